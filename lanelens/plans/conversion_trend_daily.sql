-- Daily unweighted mean conversion rate.
SELECT base_date, avg(CAST(conversion_rate_pct AS DOUBLE)) AS avg_conversion_rate
FROM {{rows(lane_conversion_exact)}} r
WHERE base_date IS NOT NULL AND conversion_rate_pct IS NOT NULL
GROUP BY base_date
