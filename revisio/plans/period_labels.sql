-- Day, month and quarter labels and the quarter ordinal of each distinct dated announcement.
WITH t AS (SELECT DISTINCT event_id, area, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS s FROM policy_events),
d AS (
    SELECT event_id, area,
           COALESCE(CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE END,
                    CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_strptime(s, '%Y%m%d')::DATE END) AS date
    FROM t)
SELECT event_id, area, date, strftime(date, '%Y-%m-%d') AS day, strftime(date, '%Y-%m') AS month,
       CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) * 4 + quarter(date) AS INTEGER) AS ordinal
FROM d WHERE date IS NOT NULL
