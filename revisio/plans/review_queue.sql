-- Review queue over all categories: pending first, then by number; trimmed surrounding context.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY suggestion_key DESC) AS rn
                   FROM edit_suggestions) WHERE rn = 1),
items AS (SELECT run_id, decided_at, unnest(decisions) AS item FROM edit_decisions),
best AS (SELECT run_id, item.id AS id, arg_max({'s': item.status, 'r': item.replacement_text},
                   {'t': decided_at, 'sn': item.status IS NOT NULL, 's': coalesce(item.status, ''),
                    'rn': item.replacement_text IS NOT NULL, 'r': coalesce(item.replacement_text, '')}) AS best
         FROM items GROUP BY run_id, item.id),
o AS (
    SELECT s.run_id, s.id, s.seq, s.category, s.context_before, s.context_after,
           CASE WHEN b.id IS NOT NULL THEN b.best.s
                WHEN s.status IS NULL OR s.status = '' THEN 'pending' ELSE s.status END AS status,
           CASE WHEN b.id IS NOT NULL THEN b.best.r ELSE coalesce(s.replacement_text, '') END AS replacement_text
    FROM s LEFT JOIN best b ON b.run_id = s.run_id AND b.id = s.id)
SELECT run_id, id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY CASE WHEN status = 'pending' THEN 0 ELSE 1 END, seq, id)
            AS INTEGER) AS position,
       seq AS number, category, status, replacement_text,
       right(coalesce(context_before, ''), 140) AS ctx_before, left(coalesce(context_after, ''), 140) AS ctx_after
FROM o
