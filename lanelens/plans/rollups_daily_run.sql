-- Totals of the conversion summary after its last morning run, for every filter selection, per month and over all days.
WITH s AS (
    SELECT coalesce(lane_type, 'None') AS lane_type, is_registered, coalesce(device_platform, 'None') AS device_platform,
           coalesce(distribution_tenant, 'None') AS distribution_tenant, last_day(base_date) AS month_end,
           distinct_user_impressions AS i, distinct_user_clicks AS c, conversion_rate_pct AS r
    FROM {{rows(conversion_daily_run)}}
         d (base_date, lane_type, is_registered, device_platform, distribution_tenant, distinct_user_impressions, distinct_user_clicks, conversion_rate_pct)
)
SELECT lane_type, is_registered, device_platform, distribution_tenant, month_end, count(*) AS summary_rows,
       CAST(sum(i) AS BIGINT) AS total_impressions, CAST(sum(c) AS BIGINT) AS total_clicks,
       CASE WHEN sum(i) > 0 THEN CAST(sum(c) * 100.0 / sum(i) AS DOUBLE) END AS conversion_rate, CAST(sum(r) AS DOUBLE) / nullif(count(r), 0) AS mean_rate
FROM s GROUP BY CUBE (lane_type, is_registered, device_platform, distribution_tenant, month_end)
