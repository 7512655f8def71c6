-- Outcome change from the month before to h months after (h = 0..24), by calendar month.
WITH m AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area, strftime(daten, '%Y-%m') ORDER BY row_no DESC) AS rn
                   FROM macro_monthly) WHERE rn = 1),
l AS (
    SELECT area, strftime(daten, '%Y-%m') AS month, year(daten) * 12 + month(daten) - 1 AS midx, o.outcome, o.x
    FROM m, LATERAL (VALUES
        ('unrate', CASE WHEN isfinite(unrate) THEN unrate END), ('ffr', CASE WHEN isfinite(ffr) THEN ffr END),
        ('ebp', CASE WHEN isfinite(ebp) THEN ebp END),
        ('cpiaucsl', CASE WHEN isfinite(cpiaucsl) AND cpiaucsl > 0 THEN 100 * ln(cpiaucsl) END),
        ('pcepi', CASE WHEN isfinite(pcepi) AND pcepi > 0 THEN 100 * ln(pcepi) END),
        ('indpro', CASE WHEN isfinite(indpro) AND indpro > 0 THEN 100 * ln(indpro) END)) AS o(outcome, x)),
hs AS (SELECT unnest(range(0, 25)) AS h)
SELECT t.area, t.month, t.outcome, CAST(hs.h AS INTEGER) AS h, a.x - b.x AS change
FROM l t CROSS JOIN hs
LEFT JOIN l a ON a.area = t.area AND a.outcome = t.outcome AND a.midx = t.midx + hs.h
LEFT JOIN l b ON b.area = t.area AND b.outcome = t.outcome AND b.midx = t.midx - 1
