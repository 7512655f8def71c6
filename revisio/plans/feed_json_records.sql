-- Effective funds-rate records unnested from JSON rate documents.
WITH j AS (
    SELECT file_id, area, line_no, try_cast(regexp_replace(line, '^\x{FEFF}', '') AS JSON) AS doc
    FROM feed_lines WHERE feed = 'effr_json'),
e AS (
    SELECT file_id, area, line_no, unnest(from_json(doc -> '$.refRates',
                                           '[{"type":"VARCHAR","effectiveDate":"VARCHAR","percentRate":"VARCHAR"}]')) AS r
    FROM j WHERE doc IS NOT NULL)
SELECT file_id, area, line_no,
       CASE WHEN regexp_matches(trim(r.effectiveDate), '^\d{4}-\d{2}-\d{2}$')
            THEN try_strptime(trim(r.effectiveDate), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN regexp_matches(trim(r.percentRate), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                 AND isfinite(try_cast(trim(r.percentRate) AS DOUBLE))
            THEN try_cast(trim(r.percentRate) AS DOUBLE) END AS rate
FROM e
WHERE r."type" = 'EFFR'
  AND regexp_matches(trim(r.effectiveDate), '^\d{4}-\d{2}-\d{2}$')
  AND try_strptime(trim(r.effectiveDate), '%Y-%m-%d') IS NOT NULL
