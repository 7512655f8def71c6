-- Announcement dates read from mixed-format text: trimmed, then yyyy-MM-dd, M/d/yyyy or yyyyMMdd
-- (whole string, real dates), else null; every row kept.
WITH t AS (SELECT event_id, date_text, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events)
SELECT event_id, date_text,
       COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
FROM t
