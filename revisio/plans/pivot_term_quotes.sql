-- Term-structure quotes pivoted to one row per area and date; the first usable quote wins.
WITH q AS (
    SELECT row_no, area, horizon, modified * source_ed2 / 12.5 AS raw,
           CASE WHEN regexp_matches(substr(quote_date, 1, 10), '^\d{4}-\d{2}-\d{2}$')
                THEN try_strptime(substr(quote_date, 1, 10), '%Y-%m-%d')::DATE END AS date
    FROM term_quotes
    WHERE horizon IN ('FF2', 'ED2', 'ED3', 'ED4', 'ED5', 'ED6', 'ED7', 'ED8')),
v AS (SELECT area, date, horizon, arg_min(raw, row_no) FILTER (WHERE raw IS NOT NULL AND NOT isnan(raw)) AS raw
      FROM q WHERE date IS NOT NULL GROUP BY area, date, horizon)
SELECT area, date,
       max(raw) FILTER (WHERE horizon = 'FF2') AS FF2, max(raw) FILTER (WHERE horizon = 'ED2') AS ED2,
       max(raw) FILTER (WHERE horizon = 'ED3') AS ED3, max(raw) FILTER (WHERE horizon = 'ED4') AS ED4,
       max(raw) FILTER (WHERE horizon = 'ED5') AS ED5, max(raw) FILTER (WHERE horizon = 'ED6') AS ED6,
       max(raw) FILTER (WHERE horizon = 'ED7') AS ED7, max(raw) FILTER (WHERE horizon = 'ED8') AS ED8
FROM v GROUP BY area, date
