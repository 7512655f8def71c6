-- Distinct announcements whose ed1..ed4 surprises are all finite.
SELECT DISTINCT event_id, area, ed1, ed2, ed3, ed4
FROM policy_events
WHERE isfinite(ed1) AND isfinite(ed2) AND isfinite(ed3) AND isfinite(ed4)
