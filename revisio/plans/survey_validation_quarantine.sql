-- Survey answers set aside, with every reason that applies in a fixed order.
WITH s AS (SELECT DISTINCT * FROM survey_responses),
l AS (SELECT respondent_id, year, quarter, variable, max({'t': submitted_at, 'r': response_id}) AS last
      FROM s GROUP BY respondent_id, year, quarter, variable),
j AS (
    SELECT s.*, l.last,
           (year * 4 + quarter - 1) + 2 AS qi2
    FROM s JOIN l USING (respondent_id, year, quarter, variable)),
r AS (
    SELECT response_id, area, respondent_id, year, quarter, variable, list_filter([
        CASE WHEN quarter NOT BETWEEN 1 AND 4 THEN 'bad_quarter' END,
        CASE WHEN (q_m1 IS NOT NULL AND NOT isfinite(q_m1)) OR (q0 IS NOT NULL AND NOT isfinite(q0))
               OR (q1 IS NOT NULL AND NOT isfinite(q1)) OR (q2 IS NOT NULL AND NOT isfinite(q2))
               OR (q3 IS NOT NULL AND NOT isfinite(q3)) OR (q4 IS NOT NULL AND NOT isfinite(q4))
               OR (yr_b IS NOT NULL AND NOT isfinite(yr_b)) OR (yr_c IS NOT NULL AND NOT isfinite(yr_c))
               OR (yr_d IS NOT NULL AND NOT isfinite(yr_d)) OR (y5 IS NOT NULL AND NOT isfinite(y5))
               OR (y10 IS NOT NULL AND NOT isfinite(y10)) THEN 'nan_value' END,
        CASE WHEN NOT (coalesce(isfinite(q_m1), false) OR coalesce(isfinite(q0), false) OR coalesce(isfinite(q1), false)
                    OR coalesce(isfinite(q2), false) OR coalesce(isfinite(q3), false) OR coalesce(isfinite(q4), false)
                    OR coalesce(isfinite(yr_b), false) OR coalesce(isfinite(yr_c), false)
                    OR coalesce(isfinite(yr_d), false) OR coalesce(isfinite(y5), false)
                    OR coalesce(isfinite(y10), false)) THEN 'empty' END,
        CASE WHEN {'t': submitted_at, 'r': response_id} < last THEN 'superseded' END,
        CASE WHEN submitted_at >= make_timestamp(CAST(floor(qi2 / 4) AS BIGINT), CAST((qi2 % 4) * 3 + 1 AS BIGINT),
                                                 1, 0, 0, 0) THEN 'late' END], lambda x: x IS NOT NULL) AS reasons
    FROM j)
SELECT * FROM r WHERE len(reasons) > 0
