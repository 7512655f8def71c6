-- Spread of revisions per area, variable, quarter and horizon: count, population sd and IQR.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY respondent_id, year, quarter, variable
                                 ORDER BY submitted_at DESC, response_id DESC) AS rn
    FROM survey_responses
), cur AS (
    SELECT area, respondent_id, year, quarter, variable, year * 4 + quarter - 1 AS qi,
           CASE WHEN isfinite(q_m1) THEN q_m1 END AS q_m1, CASE WHEN isfinite(q0) THEN q0 END AS q0,
           CASE WHEN isfinite(q1) THEN q1 END AS q1, CASE WHEN isfinite(q2) THEN q2 END AS q2,
           CASE WHEN isfinite(q3) THEN q3 END AS q3, CASE WHEN isfinite(q4) THEN q4 END AS q4,
           CASE WHEN isfinite(yr_b) THEN yr_b END AS yr_b, CASE WHEN isfinite(yr_c) THEN yr_c END AS yr_c,
           CASE WHEN isfinite(yr_d) THEN yr_d END AS yr_d, CASE WHEN isfinite(y5) THEN y5 END AS y5,
           CASE WHEN isfinite(y10) THEN y10 END AS y10
    FROM ranked WHERE rn = 1
), pairs AS (
    SELECT c.*, p.q0 AS p_q0, p.q1 AS p_q1, p.q2 AS p_q2, p.q3 AS p_q3, p.q4 AS p_q4,
           p.yr_b AS p_yr_b, p.yr_c AS p_yr_c, p.yr_d AS p_yr_d, p.y5 AS p_y5, t.y10 AS p_y10
    FROM cur c
    LEFT JOIN cur p ON p.respondent_id = c.respondent_id AND p.variable = c.variable AND p.qi = c.qi - 1
    LEFT JOIN cur t ON t.respondent_id = c.respondent_id AND t.variable = c.variable
                   AND t.year = c.year - 1 AND t.quarter = 1
), revs AS (
    SELECT area, variable, year, quarter, h.horizon, h.revision
    FROM pairs, LATERAL (VALUES
        ('-1', q_m1 - p_q0), ('0', q0 - p_q1), ('1', q1 - p_q2), ('2', q2 - p_q3), ('3', q3 - p_q4),
        ('B', yr_b - CASE WHEN quarter = 1 THEN p_yr_c ELSE p_yr_b END),
        ('C', yr_c - CASE WHEN quarter = 1 THEN p_yr_d ELSE p_yr_c END),
        ('D', CASE WHEN quarter <> 1 THEN yr_d - p_yr_d END),
        ('5Y', y5 - p_y5), ('10Y', y10 - p_y10)) AS h(horizon, revision)
)
SELECT area, variable, year, quarter, horizon, count(revision) AS n,
       CASE WHEN count(revision) >= 2 THEN stddev_pop(revision) END AS sd,
       CASE WHEN count(revision) >= 2
            THEN quantile_cont(revision, 0.75) - quantile_cont(revision, 0.25) END AS iqr
FROM revs GROUP BY area, variable, year, quarter, horizon
