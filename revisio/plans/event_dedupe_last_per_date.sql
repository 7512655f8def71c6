-- The whole raw row with the largest event_id per area and parsed date.
WITH t AS (SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT *, COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY area, date ORDER BY event_id DESC) AS rn FROM d WHERE date IS NOT NULL)
SELECT * EXCLUDE (s, rn) FROM r WHERE rn = 1
