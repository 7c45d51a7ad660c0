-- Precision headline for registered users over the precision 'Last 30 Days' preset.
WITH s AS (SELECT * FROM {{rows(precision_preset_last_30)}} x WHERE is_registered = 'yes')
SELECT CASE WHEN coalesce(sum(total_users), 0) = 0 THEN 0.0
            ELSE sum(median_recommendation_watch_ratio * total_users) / sum(total_users) END AS avg_median_ratio,
       CAST(coalesce(sum(total_users), 0) AS BIGINT) AS total_users,
       CAST(coalesce(sum(total_users) FILTER (WHERE watched_any_recommended), 0) AS BIGINT) AS watched_users,
       CASE WHEN coalesce(sum(total_users), 0) = 0 THEN 0.0
            ELSE coalesce(sum(total_users) FILTER (WHERE watched_any_recommended), 0) * 100.0 / sum(total_users) END
           AS percent_watched
FROM s
