-- Monthly mp1 shock per area by the 'main' rule: the latest main announcement with a finite shock.
WITH t AS (SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT *, COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY area, date ORDER BY event_id DESC) AS rn FROM d WHERE date IS NOT NULL),
e AS (SELECT *, strftime(date, '%Y-%m') AS month FROM r WHERE rn = 1),
g AS (SELECT area, month, arg_max(mp1, date) FILTER (WHERE isfinite(mp1) AND main = 1) AS shock, count(*) AS n_events
      FROM e GROUP BY area, month)
SELECT area, month, shock, n_events FROM g WHERE shock IS NOT NULL
