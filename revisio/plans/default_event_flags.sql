-- Announcement flags with unknown scheduled and possible filled by rule.
SELECT DISTINCT event_id, area, main, unscheduled, nzlb,
       COALESCE(scheduled, 1 - COALESCE(unscheduled, 0)) AS scheduled, COALESCE(possible, 1) AS possible
FROM policy_events
