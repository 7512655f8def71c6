-- Z-scores of ed1..ed4 per area on complete, dated, distinct announcements (population sd).
WITH t AS (SELECT DISTINCT event_id, area, ed1, ed2, ed3, ed4, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s
           FROM policy_events),
d AS (
    SELECT *, COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                       CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t),
c AS (SELECT * FROM d WHERE date IS NOT NULL AND isfinite(ed1) AND isfinite(ed2) AND isfinite(ed3) AND isfinite(ed4)),
s AS (SELECT area, avg(ed1) m1, avg(ed2) m2, avg(ed3) m3, avg(ed4) m4,
             stddev_pop(ed1) s1, stddev_pop(ed2) s2, stddev_pop(ed3) s3, stddev_pop(ed4) s4 FROM c GROUP BY area)
SELECT event_id, c.area,
       CASE WHEN s1 <> 0 THEN (ed1 - m1) / s1 END AS z_ed1, CASE WHEN s2 <> 0 THEN (ed2 - m2) / s2 END AS z_ed2,
       CASE WHEN s3 <> 0 THEN (ed3 - m3) / s3 END AS z_ed3, CASE WHEN s4 <> 0 THEN (ed4 - m4) / s4 END AS z_ed4
FROM c JOIN s USING (area)
