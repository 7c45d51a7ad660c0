-- Headline totals of the conversion summary: sums and the weighted rate (row-mean fallback).
SELECT CAST(coalesce(sum(distinct_user_impressions), 0) AS BIGINT) AS total_impressions,
       CAST(coalesce(sum(distinct_user_clicks), 0) AS BIGINT) AS total_clicks,
       CASE WHEN coalesce(sum(distinct_user_impressions), 0) > 0
            THEN sum(distinct_user_clicks) * 100.0 / sum(distinct_user_impressions)
            ELSE avg(CAST(conversion_rate_pct AS DOUBLE)) END AS avg_conversion_rate
FROM {{rows(lane_conversion_exact)}} r
