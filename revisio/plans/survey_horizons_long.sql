-- Latest answers unpivoted to labelled horizon rows (lagged quarter left out), nulls kept.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id, year, quarter, variable
                                                ORDER BY submitted_at DESC, response_id DESC) AS rn
                   FROM survey_responses) WHERE rn = 1)
SELECT area, respondent_id, year, quarter, variable, h.label, h.position, CASE WHEN isfinite(h.v) THEN h.v END AS value
FROM latest, LATERAL (VALUES ('0', 1, q0), ('1', 2, q1), ('2', 3, q2), ('3', 4, q3), ('4', 5, q4), ('B', 6, yr_b),
                             ('C', 7, yr_c), ('D', 8, yr_d), ('5Y', 9, y5), ('10Y', 10, y10)) AS h(label, position, v)
