-- Median of the non-null per-row conversion rates.
SELECT median(CAST(conversion_rate_pct AS DOUBLE)) AS median_conversion_rate FROM {{rows(lane_conversion_exact)}} r
