-- First release of the previous quarter minus the respondent's nowcast of it made in that quarter.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id, year, quarter, variable
                                                ORDER BY submitted_at DESC, response_id DESC) AS rn
                   FROM survey_responses) WHERE rn = 1),
fr AS (SELECT area, variable, year * 4 + quarter - 1 AS qi, arg_min(value, release_date) AS first_release
       FROM actual_releases WHERE isfinite(value) GROUP BY area, variable, year, quarter)
SELECT c.area, c.respondent_id, c.variable, c.year, c.quarter, fr.first_release,
       CASE WHEN isfinite(p.q0) THEN p.q0 END AS nowcast,
       fr.first_release - CASE WHEN isfinite(p.q0) THEN p.q0 END AS error
FROM latest c
LEFT JOIN latest p ON p.respondent_id = c.respondent_id AND p.variable = c.variable
                  AND p.year * 4 + p.quarter = c.year * 4 + c.quarter - 1
LEFT JOIN fr ON fr.area = c.area AND fr.variable = c.variable AND fr.qi = c.year * 4 + c.quarter - 2
