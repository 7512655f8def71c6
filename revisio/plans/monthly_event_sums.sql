-- Per area and month, sums of finite responses over the last row (largest event_id) per date.
WITH t AS (SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT *, COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY area, date ORDER BY event_id DESC) AS rn FROM d WHERE date IS NOT NULL),
e AS (
    SELECT area, strftime(date, '%Y-%m') AS month,
           CASE WHEN isfinite(ust3m) THEN ust3m END AS ust3m, CASE WHEN isfinite(ust6m) THEN ust6m END AS ust6m,
           CASE WHEN isfinite(ust2y) THEN ust2y END AS ust2y, CASE WHEN isfinite(ust5y) THEN ust5y END AS ust5y,
           CASE WHEN isfinite(ust10y) THEN ust10y END AS ust10y, CASE WHEN isfinite(ust30y) THEN ust30y END AS ust30y,
           CASE WHEN isfinite(tips5y) THEN tips5y END AS tips5y, CASE WHEN isfinite(tips10y) THEN tips10y END AS tips10y,
           CASE WHEN isfinite(tips30y) THEN tips30y END AS tips30y,
           CASE WHEN isfinite(ust5y) AND isfinite(tips5y) THEN ust5y - tips5y END AS bei5y,
           CASE WHEN isfinite(ust10y) AND isfinite(tips10y) THEN ust10y - tips10y END AS bei10y,
           CASE WHEN isfinite(ust30y) AND isfinite(tips30y) THEN ust30y - tips30y END AS bei30y,
           CASE WHEN isfinite(sp500) THEN sp500 END AS sp500, CASE WHEN isfinite(usdjpy) THEN usdjpy END AS usdjpy
    FROM r WHERE rn = 1)
SELECT area, month, sum(ust3m) AS ust3m, sum(ust6m) AS ust6m, sum(ust2y) AS ust2y, sum(ust5y) AS ust5y,
       sum(ust10y) AS ust10y, sum(ust30y) AS ust30y, sum(tips5y) AS tips5y, sum(tips10y) AS tips10y,
       sum(tips30y) AS tips30y, sum(bei5y) AS bei5y, sum(bei10y) AS bei10y, sum(bei30y) AS bei30y,
       sum(sp500) AS sp500, sum(usdjpy) AS usdjpy
FROM e GROUP BY area, month
