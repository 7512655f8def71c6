-- Accepted edits of runs whose latest payload asks to publish (any true among payloads at that time).
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY suggestion_key DESC) AS rn
                   FROM edit_suggestions) WHERE rn = 1),
items AS (SELECT run_id, decided_at, unnest(decisions) AS item FROM edit_decisions),
best AS (SELECT run_id, item.id AS id, arg_max({'s': item.status, 'r': item.replacement_text},
                   {'t': decided_at, 'sn': item.status IS NOT NULL, 's': coalesce(item.status, ''),
                    'rn': item.replacement_text IS NOT NULL, 'r': coalesce(item.replacement_text, '')}) AS best
         FROM items GROUP BY run_id, item.id),
o AS (
    SELECT s.run_id, s.id, s.seq, s.original_text,
           CASE WHEN b.id IS NOT NULL THEN b.best.s
                WHEN s.status IS NULL OR s.status = '' THEN 'pending' ELSE s.status END AS status,
           CASE WHEN b.id IS NOT NULL THEN b.best.r ELSE coalesce(s.replacement_text, '') END AS replacement_text
    FROM s LEFT JOIN best b ON b.run_id = s.run_id AND b.id = s.id),
latest AS (SELECT run_id, max(decided_at) AS t FROM edit_decisions GROUP BY run_id),
pub AS (SELECT d.run_id FROM edit_decisions d JOIN latest l ON l.run_id = d.run_id AND d.decided_at = l.t
        GROUP BY d.run_id HAVING bool_or(coalesce(d.publish, false)))
SELECT o.run_id, o.id, o.seq, o.original_text, o.replacement_text
FROM o JOIN pub USING (run_id) WHERE o.status = 'accepted'
