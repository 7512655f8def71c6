-- Estimation sample: macro months 1993-2025, outside zero-lower-bound months and the pandemic window.
WITH m AS (
    SELECT area, strftime(daten, '%Y-%m') AS month, zlb
    FROM (SELECT *, row_number() OVER (PARTITION BY area, strftime(daten, '%Y-%m') ORDER BY row_no DESC) AS rn
          FROM macro_monthly) WHERE rn = 1)
SELECT area, month FROM m
WHERE CAST(substr(month, 1, 4) AS INTEGER) BETWEEN 1993 AND 2025
  AND NOT coalesce(zlb = 1, false)
  AND NOT (month BETWEEN '2020-03' AND '2021-03')
