-- bs per distinct announcement, or mps for areas whose bs is missing on every announcement.
WITH e AS (SELECT DISTINCT event_id, area, CASE WHEN isfinite(bs) THEN bs END AS bs,
                           CASE WHEN isfinite(mps) THEN mps END AS mps FROM policy_events),
a AS (SELECT area, count(bs) = 0 AS fallback FROM e GROUP BY area)
SELECT event_id, e.area, CASE WHEN fallback THEN mps ELSE bs END AS bs_used, fallback FROM e JOIN a USING (area)
