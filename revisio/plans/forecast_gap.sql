-- Staff minus private forecast per area, series, month, variable and horizon (first row per month).
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area, series, ym ORDER BY row_no) AS rn
                          FROM consensus_exports) WHERE rn = 1)
SELECT area, series, ym AS month, g.variable, g.horizon,
       CASE WHEN isfinite(g.staff) AND isfinite(g.private) THEN g.staff - g.private END AS gap
FROM f, LATERAL (VALUES
    ('cpi', 0, gpcpif0, cpi_0), ('cpi', 1, gpcpif1, cpi_1), ('cpi', 2, gpcpif2, cpi_2), ('cpi', 3, gpcpif3, cpi_3),
    ('cpi', 4, gpcpif4, cpi_4), ('rgdp', 0, grgdpf0, rgdp_0), ('rgdp', 1, grgdpf1, rgdp_1), ('rgdp', 2, grgdpf2, rgdp_2),
    ('rgdp', 3, grgdpf3, rgdp_3), ('rgdp', 4, grgdpf4, rgdp_4), ('un', 0, unempf0, un_0), ('un', 1, unempf1, un_1),
    ('un', 2, unempf2, un_2), ('un', 3, unempf3, un_3), ('un', 4, unempf4, un_4), ('ffr', 0, ffr0, ff_0),
    ('ffr', 1, ffr1, ff_1), ('ffr', 2, ffr2, ff_2), ('ffr', 3, ffr3, ff_3), ('ffr', 4, ffr4, ff_4))
    AS g(variable, horizon, staff, private)
