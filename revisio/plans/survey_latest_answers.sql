-- Latest submission per respondent, year, quarter and variable (ties to the larger response_id).
SELECT response_id, area, respondent_id, year, quarter, variable, q_m1, q0, q1, q2, q3, q4, yr_b, yr_c, yr_d,
       y5, y10, submitted_at
FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id, year, quarter, variable
                                   ORDER BY submitted_at DESC, response_id DESC) AS rn
      FROM survey_responses)
WHERE rn = 1
