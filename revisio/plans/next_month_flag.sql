-- 1 when the area has a dated announcement in the following calendar month, else 0.
WITH t AS (SELECT DISTINCT event_id, area, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT event_id, area,
           COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                    CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
m AS (SELECT DISTINCT area, year(date) * 12 + month(date) - 1 AS midx FROM d WHERE date IS NOT NULL)
SELECT d.event_id, d.area, d.date,
       CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.area = d.area AND m.midx = year(d.date) * 12 + month(d.date))
            THEN 1 ELSE 0 END AS next_month
FROM d WHERE d.date IS NOT NULL
