-- Per area and month, the earliest finite value of each market control over last-per-date rows.
WITH t AS (SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT *, COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY area, date ORDER BY event_id DESC) AS rn FROM d WHERE date IS NOT NULL),
e AS (SELECT *, strftime(date, '%Y-%m') AS month FROM r WHERE rn = 1)
SELECT area, month,
       arg_min(nfp_surp, date) FILTER (WHERE isfinite(nfp_surp)) AS nfp_surp,
       arg_min(nfp_12m, date) FILTER (WHERE isfinite(nfp_12m)) AS nfp_12m,
       arg_min(sp500_3m, date) FILTER (WHERE isfinite(sp500_3m)) AS sp500_3m,
       arg_min(slope_3m, date) FILTER (WHERE isfinite(slope_3m)) AS slope_3m,
       arg_min(bcom_3m, date) FILTER (WHERE isfinite(bcom_3m)) AS bcom_3m,
       arg_min(tr_skew, date) FILTER (WHERE isfinite(tr_skew)) AS tr_skew
FROM e GROUP BY area, month
