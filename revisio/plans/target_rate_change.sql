-- Monthly target-rate change against the previous present month (larger row_no per month kept).
WITH m AS (
    SELECT area, strftime(daten, '%Y-%m') AS month, CASE WHEN isfinite(tffr) THEN tffr END AS tffr
    FROM (SELECT *, row_number() OVER (PARTITION BY area, strftime(daten, '%Y-%m') ORDER BY row_no DESC) AS rn
          FROM macro_monthly) WHERE rn = 1)
SELECT area, month, tffr, tffr - lag(tffr) OVER (PARTITION BY area ORDER BY month) AS dtffr FROM m
