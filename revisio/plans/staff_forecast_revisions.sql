-- Staff forecast revisions since the previous round, re-aligned when the forecast quarter rolls.
WITH s AS (
    SELECT DISTINCT area, variable,
           CASE WHEN regexp_matches(meeting_date, '^\d{8}$') THEN try_strptime(meeting_date, '%Y%m%d')::DATE END AS meeting_date,
           CASE WHEN regexp_matches(round_date, '^\d{8}$') THEN try_strptime(round_date, '%Y%m%d')::DATE END AS round_date,
           CASE WHEN isfinite(b1) THEN b1 END AS b1, CASE WHEN isfinite(f0) THEN f0 END AS f0,
           CASE WHEN isfinite(f1) THEN f1 END AS f1, CASE WHEN isfinite(f2) THEN f2 END AS f2,
           CASE WHEN isfinite(f3) THEN f3 END AS f3, CASE WHEN isfinite(f4) THEN f4 END AS f4
    FROM staff_forecasts),
w AS (
    SELECT *, year(round_date) * 4 + quarter(round_date) AS q,
           lag(year(round_date) * 4 + quarter(round_date)) OVER o AS pq,
           lag(b1) OVER o AS pb1, lag(f0) OVER o AS pf0, lag(f1) OVER o AS pf1, lag(f2) OVER o AS pf2,
           lag(f3) OVER o AS pf3, lag(f4) OVER o AS pf4
    FROM s WHERE meeting_date IS NOT NULL AND round_date IS NOT NULL
    WINDOW o AS (PARTITION BY area, variable ORDER BY meeting_date))
SELECT area, variable, meeting_date, round_date,
       CASE WHEN q = pq THEN b1 - pb1 WHEN q > pq THEN b1 - pf0 END AS d_b1,
       CASE WHEN q = pq THEN f0 - pf0 WHEN q > pq THEN f0 - pf1 END AS d_f0,
       CASE WHEN q = pq THEN f1 - pf1 WHEN q > pq THEN f1 - pf2 END AS d_f1,
       CASE WHEN q = pq THEN f2 - pf2 WHEN q > pq THEN f2 - pf3 END AS d_f2,
       CASE WHEN q = pq THEN f3 - pf3 WHEN q > pq THEN f3 - pf4 END AS d_f3
FROM w
