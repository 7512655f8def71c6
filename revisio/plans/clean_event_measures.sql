-- Event measures as finite doubles, every row kept.
SELECT event_id, area,
       CASE WHEN isfinite(mp1) THEN mp1 END AS mp1, CASE WHEN isfinite(mp2) THEN mp2 END AS mp2,
       CASE WHEN isfinite(ff1) THEN ff1 END AS ff1, CASE WHEN isfinite(ff2) THEN ff2 END AS ff2,
       CASE WHEN isfinite(ff3) THEN ff3 END AS ff3, CASE WHEN isfinite(ff4) THEN ff4 END AS ff4,
       CASE WHEN isfinite(ff5) THEN ff5 END AS ff5, CASE WHEN isfinite(ff6) THEN ff6 END AS ff6,
       CASE WHEN isfinite(ed1) THEN ed1 END AS ed1, CASE WHEN isfinite(ed2) THEN ed2 END AS ed2,
       CASE WHEN isfinite(ed3) THEN ed3 END AS ed3, CASE WHEN isfinite(ed4) THEN ed4 END AS ed4,
       CASE WHEN isfinite(ed5) THEN ed5 END AS ed5, CASE WHEN isfinite(ed6) THEN ed6 END AS ed6,
       CASE WHEN isfinite(ed7) THEN ed7 END AS ed7, CASE WHEN isfinite(ed8) THEN ed8 END AS ed8,
       CASE WHEN isfinite(ust3m) THEN ust3m END AS ust3m, CASE WHEN isfinite(ust6m) THEN ust6m END AS ust6m,
       CASE WHEN isfinite(ust2y) THEN ust2y END AS ust2y, CASE WHEN isfinite(ust5y) THEN ust5y END AS ust5y,
       CASE WHEN isfinite(ust10y) THEN ust10y END AS ust10y, CASE WHEN isfinite(ust30y) THEN ust30y END AS ust30y,
       CASE WHEN isfinite(tips5y) THEN tips5y END AS tips5y, CASE WHEN isfinite(tips10y) THEN tips10y END AS tips10y,
       CASE WHEN isfinite(tips30y) THEN tips30y END AS tips30y, CASE WHEN isfinite(sp500) THEN sp500 END AS sp500,
       CASE WHEN isfinite(usdjpy) THEN usdjpy END AS usdjpy, CASE WHEN isfinite(nfp_surp) THEN nfp_surp END AS nfp_surp,
       CASE WHEN isfinite(nfp_12m) THEN nfp_12m END AS nfp_12m, CASE WHEN isfinite(sp500_3m) THEN sp500_3m END AS sp500_3m,
       CASE WHEN isfinite(slope_3m) THEN slope_3m END AS slope_3m, CASE WHEN isfinite(bcom_3m) THEN bcom_3m END AS bcom_3m,
       CASE WHEN isfinite(tr_skew) THEN tr_skew END AS tr_skew, CASE WHEN isfinite(brw) THEN brw END AS brw,
       CASE WHEN isfinite(ns) THEN ns END AS ns, CASE WHEN isfinite(mps) THEN mps END AS mps,
       CASE WHEN isfinite(bs) THEN bs END AS bs
FROM policy_events
