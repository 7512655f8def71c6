-- Least-squares slope of ed4 on mp1 per area over distinct announcements with both finite.
WITH e AS (SELECT DISTINCT event_id, area, mp1, ed4 FROM policy_events WHERE isfinite(mp1) AND isfinite(ed4))
SELECT area, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(mp1) <> 0 THEN covar_pop(mp1, ed4) / var_pop(mp1) END AS slope
FROM e GROUP BY area
