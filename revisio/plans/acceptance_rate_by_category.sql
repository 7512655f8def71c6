-- Accepted share of decided suggestions per category over the current decisions.
WITH s AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY suggestion_key DESC) AS rn
                   FROM edit_suggestions) WHERE rn = 1),
items AS (SELECT run_id, decided_at, unnest(decisions) AS item FROM edit_decisions),
best AS (SELECT run_id, item.id AS id, arg_max({'s': item.status, 'r': item.replacement_text},
                   {'t': decided_at, 'sn': item.status IS NOT NULL, 's': coalesce(item.status, ''),
                    'rn': item.replacement_text IS NOT NULL, 'r': coalesce(item.replacement_text, '')}) AS best
         FROM items GROUP BY run_id, item.id),
o AS (
    SELECT s.run_id, s.category,
           CASE WHEN b.id IS NOT NULL THEN b.best.s
                WHEN s.status IS NULL OR s.status = '' THEN 'pending' ELSE s.status END AS status
    FROM s LEFT JOIN best b ON b.run_id = s.run_id AND b.id = s.id)
SELECT category, count(*) AS n, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       CASE WHEN count(*) FILTER (WHERE status IN ('accepted', 'rejected')) > 0
            THEN count(*) FILTER (WHERE status = 'accepted') / count(*) FILTER (WHERE status IN ('accepted', 'rejected'))
       END AS accept_rate,
       count(DISTINCT run_id) AS n_runs
FROM o GROUP BY category
