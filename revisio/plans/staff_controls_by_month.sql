-- Per area and meeting month, the earliest finite staff level and revision of each column.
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
           lag(f3) OVER o AS pf3
    FROM s WHERE meeting_date IS NOT NULL AND round_date IS NOT NULL
    WINDOW o AS (PARTITION BY area, variable ORDER BY meeting_date)),
r AS (
    SELECT area, variable, meeting_date, strftime(meeting_date, '%Y-%m') AS month, b1, f0, f1, f2, f3,
           CASE WHEN q = pq THEN b1 - pb1 WHEN q > pq THEN b1 - pf0 END AS d_b1,
           CASE WHEN q = pq THEN f0 - pf0 WHEN q > pq THEN f0 - pf1 END AS d_f0,
           CASE WHEN q = pq THEN f1 - pf1 WHEN q > pq THEN f1 - pf2 END AS d_f1,
           CASE WHEN q = pq THEN f2 - pf2 WHEN q > pq THEN f2 - pf3 END AS d_f2
    FROM w)
SELECT area, month,
       arg_min(b1, meeting_date) FILTER (WHERE variable = 'gRGDP' AND b1 IS NOT NULL) AS gRGDPB1,
       arg_min(f0, meeting_date) FILTER (WHERE variable = 'gRGDP' AND f0 IS NOT NULL) AS gRGDPF0,
       arg_min(f1, meeting_date) FILTER (WHERE variable = 'gRGDP' AND f1 IS NOT NULL) AS gRGDPF1,
       arg_min(f2, meeting_date) FILTER (WHERE variable = 'gRGDP' AND f2 IS NOT NULL) AS gRGDPF2,
       arg_min(f3, meeting_date) FILTER (WHERE variable = 'gRGDP' AND f3 IS NOT NULL) AS gRGDPF3,
       arg_min(d_b1, meeting_date) FILTER (WHERE variable = 'gRGDP' AND d_b1 IS NOT NULL) AS DgRGDPB1,
       arg_min(d_f0, meeting_date) FILTER (WHERE variable = 'gRGDP' AND d_f0 IS NOT NULL) AS DgRGDPF0,
       arg_min(d_f1, meeting_date) FILTER (WHERE variable = 'gRGDP' AND d_f1 IS NOT NULL) AS DgRGDPF1,
       arg_min(d_f2, meeting_date) FILTER (WHERE variable = 'gRGDP' AND d_f2 IS NOT NULL) AS DgRGDPF2,
       arg_min(b1, meeting_date) FILTER (WHERE variable = 'gPGDP' AND b1 IS NOT NULL) AS gPGDPB1,
       arg_min(f0, meeting_date) FILTER (WHERE variable = 'gPGDP' AND f0 IS NOT NULL) AS gPGDPF0,
       arg_min(f1, meeting_date) FILTER (WHERE variable = 'gPGDP' AND f1 IS NOT NULL) AS gPGDPF1,
       arg_min(f2, meeting_date) FILTER (WHERE variable = 'gPGDP' AND f2 IS NOT NULL) AS gPGDPF2,
       arg_min(f3, meeting_date) FILTER (WHERE variable = 'gPGDP' AND f3 IS NOT NULL) AS gPGDPF3,
       arg_min(d_b1, meeting_date) FILTER (WHERE variable = 'gPGDP' AND d_b1 IS NOT NULL) AS DgPGDPB1,
       arg_min(d_f0, meeting_date) FILTER (WHERE variable = 'gPGDP' AND d_f0 IS NOT NULL) AS DgPGDPF0,
       arg_min(d_f1, meeting_date) FILTER (WHERE variable = 'gPGDP' AND d_f1 IS NOT NULL) AS DgPGDPF1,
       arg_min(d_f2, meeting_date) FILTER (WHERE variable = 'gPGDP' AND d_f2 IS NOT NULL) AS DgPGDPF2,
       arg_min(f0, meeting_date) FILTER (WHERE variable = 'UNEMP' AND f0 IS NOT NULL) AS UNEMPF0
FROM r GROUP BY area, month
