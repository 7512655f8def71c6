-- The four chosen daily series aligned on date per area, with the number present.
WITH l AS (
    SELECT file_id, area, feed, line_no, regexp_replace(line, '^\x{FEFF}', '') AS text FROM feed_lines),
h AS (
    SELECT file_id, min(line_no) AS hno FROM l
    WHERE feed IN ('dff', 'ffr_hist', 'dgs3mo', 'dtb3') AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY file_id),
csv AS (
    SELECT l.file_id, l.area, l.feed, l.line_no,
           regexp_replace(string_split(l.text, ',')[1], '^\s+|\s+$', '', 'g') AS c1,
           CASE WHEN len(string_split(l.text, ',')) >= 2
                THEN regexp_replace(string_split(l.text, ',')[2], '^\s+|\s+$', '', 'g') END AS c2
    FROM l JOIN h USING (file_id) WHERE l.line_no > h.hno),
csv_obs AS (
    SELECT area, file_id, line_no, feed,
           CASE feed WHEN 'dff' THEN 'rate_ffr' WHEN 'ffr_hist' THEN 'rate_ffr' ELSE 'rate_3m' END AS series,
           CASE feed WHEN 'dff' THEN 1 WHEN 'ffr_hist' THEN 2 WHEN 'dgs3mo' THEN 1 ELSE 2 END AS priority,
           0 AS rank,
           CASE WHEN regexp_matches(c1, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(c1, '%Y-%m-%d')::DATE END AS date,
           CASE WHEN regexp_matches(c2, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AND isfinite(try_cast(c2 AS DOUBLE))
                THEN try_cast(c2 AS DOUBLE) END AS value
    FROM csv),
js AS (
    SELECT file_id, area, line_no,
           unnest(from_json(try_cast(text AS JSON) -> '$.refRates',
                            '[{"type":"VARCHAR","effectiveDate":"VARCHAR","percentRate":"VARCHAR"}]')) AS r
    FROM l WHERE feed = 'effr_json' AND try_cast(text AS JSON) IS NOT NULL),
js_obs AS (
    SELECT area, file_id, line_no, 'effr_json' AS feed, 'rate_ffr' AS series, 2 AS priority, 1 AS rank,
           CASE WHEN regexp_matches(trim(r.effectiveDate), '^\d{4}-\d{2}-\d{2}$')
                THEN try_strptime(trim(r.effectiveDate), '%Y-%m-%d')::DATE END AS date,
           CASE WHEN regexp_matches(trim(r.percentRate), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                     AND isfinite(try_cast(trim(r.percentRate) AS DOUBLE))
                THEN try_cast(trim(r.percentRate) AS DOUBLE) END AS value
    FROM js WHERE r."type" = 'EFFR'),
ph AS (
    SELECT file_id, min(line_no) AS hno,
           list_transform(string_split(arg_min(text, line_no), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
    FROM l WHERE feed = 'gsw' AND starts_with(text, 'Date,') GROUP BY file_id),
pc AS (
    SELECT l.file_id, l.area, l.line_no,
           list_transform(string_split(l.text, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS cells,
           list_position(ph.names, 'SVENY01') AS p1, list_position(ph.names, 'SVENY02') AS p2
    FROM l JOIN ph USING (file_id)
    WHERE l.feed = 'gsw' AND l.line_no > ph.hno AND regexp_replace(l.text, '^\s+|\s+$', '', 'g') <> ''),
pre_obs AS (
    SELECT area, file_id, line_no, 'gsw' AS feed, s.series, 1 AS priority, 0 AS rank,
           CASE WHEN regexp_matches(cells[1], '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(cells[1], '%Y-%m-%d')::DATE END AS date,
           CASE WHEN s.p > 0 AND regexp_matches(cells[s.p], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                     AND isfinite(try_cast(cells[s.p] AS DOUBLE)) THEN try_cast(cells[s.p] AS DOUBLE) END AS value
    FROM pc, LATERAL (VALUES ('rate_1y', p1), ('rate_2y', p2)) AS s(series, p)),
obs AS (
    SELECT * FROM (SELECT area, file_id, line_no, series, priority, rank, date, value FROM csv_obs
                   UNION ALL SELECT area, file_id, line_no, series, priority, rank, date, value FROM js_obs
                   UNION ALL SELECT area, file_id, line_no, series, priority, rank, date, value FROM pre_obs)
    WHERE date IS NOT NULL),
chosen AS (SELECT area, series, min(priority) AS priority FROM obs GROUP BY area, series),
picked AS (SELECT obs.* FROM obs JOIN chosen USING (area, series, priority)),
per AS (
    SELECT area, series, date, arg_max_null(value, {'r': rank, 'l': line_no, 'f': file_id}) AS value
    FROM picked GROUP BY area, series, date),
wide AS (
    SELECT area, date,
           max(value) FILTER (WHERE series = 'rate_ffr') AS rate_ffr, max(value) FILTER (WHERE series = 'rate_3m') AS rate_3m,
           max(value) FILTER (WHERE series = 'rate_1y') AS rate_1y, max(value) FILTER (WHERE series = 'rate_2y') AS rate_2y
    FROM per GROUP BY area, date)
SELECT *, CAST((rate_ffr IS NOT NULL)::INT + (rate_3m IS NOT NULL)::INT + (rate_1y IS NOT NULL)::INT
                 + (rate_2y IS NOT NULL)::INT AS INTEGER) AS n_present
FROM wide
WHERE rate_ffr IS NOT NULL OR rate_3m IS NOT NULL OR rate_1y IS NOT NULL OR rate_2y IS NOT NULL
