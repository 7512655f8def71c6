-- Consensus per area, variable, quarter and horizon label over the latest answers.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id, year, quarter, variable
                                                ORDER BY submitted_at DESC, response_id DESC) AS rn
                   FROM survey_responses) WHERE rn = 1),
long AS (
    SELECT area, variable, year, quarter, h.label, CASE WHEN isfinite(h.v) THEN h.v END AS value
    FROM latest, LATERAL (VALUES ('-1', q_m1), ('0', q0), ('1', q1), ('2', q2), ('3', q3), ('4', q4),
                                 ('B', yr_b), ('C', yr_c), ('D', yr_d), ('5Y', y5), ('10Y', y10)) AS h(label, v))
SELECT area, variable, year, quarter, label, count(value) AS n, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd
FROM long GROUP BY area, variable, year, quarter, label
