-- Monthly means of the preamble-file yields per area; every month of the area's span present.
WITH l AS (
    SELECT file_id, area, line_no, regexp_replace(line, '^\x{FEFF}', '') AS text FROM feed_lines WHERE feed = 'gsw'),
h AS (
    SELECT file_id, min(line_no) AS hno,
           list_transform(string_split(arg_min(text, line_no), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
    FROM l WHERE starts_with(text, 'Date,') GROUP BY file_id),
c AS (
    SELECT l.file_id, l.area, l.line_no,
           list_transform(string_split(l.text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS cells,
           list_position(h.names, 'SVENY01') AS p1, list_position(h.names, 'SVENY02') AS p2
    FROM l JOIN h USING (file_id)
    WHERE l.line_no > h.hno AND regexp_replace(l.text, '^\s+|\s+$', '', 'g') <> ''),
t AS (
    SELECT file_id, area, line_no,
           CASE WHEN regexp_matches(cells[1], '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(cells[1], '%Y-%m-%d')::DATE END AS date,
           CASE WHEN p1 > 0 AND regexp_matches(cells[p1], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                     AND isfinite(try_cast(cells[p1] AS DOUBLE)) THEN try_cast(cells[p1] AS DOUBLE) END AS rate_1y,
           CASE WHEN p2 > 0 AND regexp_matches(cells[p2], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                     AND isfinite(try_cast(cells[p2] AS DOUBLE)) THEN try_cast(cells[p2] AS DOUBLE) END AS rate_2y
    FROM c),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, date ORDER BY line_no DESC) AS rn
                     FROM t WHERE date IS NOT NULL) WHERE rn = 1),
m AS (SELECT area, year(date) * 12 + month(date) - 1 AS midx, avg(rate_1y) AS rate_1y, avg(rate_2y) AS rate_2y
      FROM d GROUP BY area, year(date) * 12 + month(date) - 1),
span AS (SELECT area, min(midx) AS lo, max(midx) AS hi FROM m GROUP BY area),
spine AS (SELECT area, unnest(range(lo, hi + 1)) AS midx FROM span)
SELECT spine.area, printf('%04d-%02d', spine.midx // 12, spine.midx % 12 + 1) AS month, m.rate_1y, m.rate_2y
FROM spine LEFT JOIN m ON m.area = spine.area AND m.midx = spine.midx
