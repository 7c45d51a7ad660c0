-- Platform totals and shares for tenant 'stream_de' over the 'Last 90 Days' preset.
WITH t AS (
    SELECT device_platform, CAST(sum(distinct_user_impressions) AS BIGINT) AS total_impressions,
           CAST(sum(distinct_user_clicks) AS BIGINT) AS total_clicks
    FROM {{rows(preset_last_90)}} r
    WHERE device_platform IS NOT NULL AND distribution_tenant = 'stream_de' GROUP BY device_platform
),
c AS (SELECT *, CASE WHEN total_impressions = 0 THEN 0.0 ELSE total_clicks * 100.0 / total_impressions END AS ctr FROM t)
SELECT device_platform, total_impressions, total_clicks, ctr,
       total_impressions / nullif(sum(total_impressions) OVER (), 0) AS impression_share,
       ctr / nullif(sum(ctr) OVER (), 0) AS ctr_share
FROM c
