-- Survey quarters with answers per area and variable; the latest one is the default.
WITH q AS (SELECT DISTINCT area, variable, year, quarter FROM survey_responses)
SELECT area, variable, year, quarter, CAST(year AS VARCHAR) || 'Q' || CAST(quarter AS VARCHAR) AS label,
       year * 4 + quarter AS ordinal,
       (year * 4 + quarter) = max(year * 4 + quarter) OVER (PARTITION BY area, variable) AS is_default
FROM q
