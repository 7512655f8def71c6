-- Union of consensus months per area, with the series covering each.
SELECT area, ym AS month, CAST(count(DISTINCT series) AS INTEGER) AS n_series,
       bool_or(series = 'bcff') AS has_bcff, bool_or(series = 'bcei') AS has_bcei,
       bool_or(series = 'combined') AS has_combined
FROM consensus_exports GROUP BY area, ym
