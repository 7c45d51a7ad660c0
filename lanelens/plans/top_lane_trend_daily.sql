-- Daily mean rate of the five lanes with the highest unweighted mean rate.
WITH r AS (
    SELECT lane_type, base_date, CAST(conversion_rate_pct AS DOUBLE) AS rate FROM {{rows(lane_conversion_exact)}} x
    WHERE lane_type IS NOT NULL AND base_date IS NOT NULL AND conversion_rate_pct IS NOT NULL
),
top AS (SELECT lane_type FROM r GROUP BY lane_type ORDER BY avg(rate) DESC, lane_type LIMIT 5)
SELECT lane_type, base_date, avg(rate) AS avg_conversion_rate
FROM r WHERE lane_type IN (SELECT lane_type FROM top) GROUP BY lane_type, base_date
