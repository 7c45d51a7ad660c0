-- Monthly precision trend for tenant 'stream_de'.
SELECT CAST(date_trunc('month', base_date) AS DATE) AS month_start,
       CAST(sum(total_users) AS BIGINT) AS total_users,
       CAST(coalesce(sum(total_users) FILTER (WHERE watched_any_recommended), 0) AS BIGINT) AS watched_users,
       CASE WHEN sum(total_users) = 0 THEN 0.0
            ELSE coalesce(sum(total_users) FILTER (WHERE watched_any_recommended), 0) * 100.0 / sum(total_users) END
           AS percent_watched,
       avg(median_recommendation_watch_ratio) AS avg_median_ratio
FROM {{rows(recommendation_precision)}} p
WHERE base_date IS NOT NULL AND distribution_tenant IN ('stream_de')
GROUP BY 1
