-- Each last-per-date announcement with every macro row of its area and month.
WITH t AS (SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT *, COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY area, date ORDER BY event_id DESC) AS rn FROM d WHERE date IS NOT NULL),
e AS (SELECT area, date, event_id, CASE WHEN isfinite(mp1) THEN mp1 END AS mp1 FROM r WHERE rn = 1)
SELECT e.area, e.date, e.event_id, e.mp1, m.row_no, m.unrate, m.cpiaucsl, m.ffr, m.ebp
FROM e LEFT JOIN macro_monthly m ON m.area = e.area AND strftime(m.daten, '%Y-%m') = strftime(e.date, '%Y-%m')
