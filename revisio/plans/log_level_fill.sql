-- Log-level series filled with 100*ln(index) where missing and the index is positive.
SELECT row_no, area, daten,
       CASE WHEN isfinite(var_logcpi) THEN var_logcpi
            WHEN isfinite(cpiaucsl) AND cpiaucsl > 0 THEN 100 * ln(cpiaucsl) END AS var_logcpi,
       CASE WHEN isfinite(var_logip) THEN var_logip
            WHEN isfinite(indpro) AND indpro > 0 THEN 100 * ln(indpro) END AS var_logip,
       coalesce(NOT isfinite(var_logcpi), true) AND coalesce(isfinite(cpiaucsl) AND cpiaucsl > 0, false) AS filled_cpi,
       coalesce(NOT isfinite(var_logip), true) AND coalesce(isfinite(indpro) AND indpro > 0, false) AS filled_ip
FROM macro_monthly
