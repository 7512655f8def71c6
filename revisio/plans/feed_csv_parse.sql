-- Typed dated values of landed CSV rate files: the first non-blank line is the header.
WITH l AS (
    SELECT file_id, area, feed, line_no, regexp_replace(line, '^\x{FEFF}', '') AS text
    FROM feed_lines WHERE feed IN ('dff', 'ffr_hist', 'dgs3mo', 'dtb3')),
h AS (
    SELECT file_id, min(line_no) AS hno, arg_min(text, line_no) AS htext
    FROM l WHERE regexp_replace(text, '^\s+|\s+$', '', 'g') <> '' GROUP BY file_id),
c AS (
    SELECT l.file_id, l.area, l.feed, l.line_no,
           CASE WHEN len(string_split(h.htext, ',')) >= 2
                THEN regexp_replace(string_split(h.htext, ',')[2], '^\s+|\s+$', '', 'g') END AS series,
           regexp_replace(string_split(l.text, ',')[1], '^\s+|\s+$', '', 'g') AS c1,
           CASE WHEN len(string_split(l.text, ',')) >= 2
                THEN regexp_replace(string_split(l.text, ',')[2], '^\s+|\s+$', '', 'g') END AS c2
    FROM l JOIN h USING (file_id) WHERE l.line_no > h.hno),
t AS (
    SELECT file_id, area, feed, line_no, series,
           CASE WHEN regexp_matches(c1, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(c1, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN regexp_matches(c2, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND isfinite(try_cast(c2 AS DOUBLE))
                THEN try_cast(c2 AS DOUBLE) END AS value
    FROM c)
SELECT * FROM t WHERE date IS NOT NULL
