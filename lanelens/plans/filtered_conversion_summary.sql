-- Headline totals over the 'Last 30 Days' preset for platform 'tv' or a missing platform.
WITH s AS (SELECT * FROM {{rows(preset_last_30)}} x WHERE device_platform = 'tv' OR device_platform IS NULL)
SELECT CAST(coalesce(sum(distinct_user_impressions), 0) AS BIGINT) AS total_impressions,
       CAST(coalesce(sum(distinct_user_clicks), 0) AS BIGINT) AS total_clicks,
       CASE WHEN coalesce(sum(distinct_user_impressions), 0) > 0
            THEN sum(distinct_user_clicks) * 100.0 / sum(distinct_user_impressions)
            ELSE avg(CAST(conversion_rate_pct AS DOUBLE)) END AS avg_conversion_rate
FROM s
