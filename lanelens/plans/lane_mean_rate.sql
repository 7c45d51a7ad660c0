-- Unweighted mean rate per lane and the number of rows it is taken over.
SELECT lane_type, avg(CAST(conversion_rate_pct AS DOUBLE)) AS mean_conversion_rate, CAST(count(*) AS BIGINT) AS row_count
FROM {{rows(lane_conversion_exact)}} r
WHERE lane_type IS NOT NULL AND base_date IS NOT NULL AND conversion_rate_pct IS NOT NULL
GROUP BY lane_type
