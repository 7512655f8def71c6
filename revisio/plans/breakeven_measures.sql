-- Breakeven inflation per maturity per distinct announcement: nominal minus real yield change.
SELECT DISTINCT event_id, area,
       CASE WHEN isfinite(ust5y) AND isfinite(tips5y) THEN ust5y - tips5y END AS bei5y,
       CASE WHEN isfinite(ust10y) AND isfinite(tips10y) THEN ust10y - tips10y END AS bei10y,
       CASE WHEN isfinite(ust30y) AND isfinite(tips30y) THEN ust30y - tips30y END AS bei30y
FROM policy_events
