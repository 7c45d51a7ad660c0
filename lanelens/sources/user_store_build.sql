-- Activity of every known user over all event tables, redelivered events counted once.
WITH events AS (
    SELECT DISTINCT 'v' AS kind, event_id, user_id, base_date, 0 AS seconds FROM lane_views
    UNION ALL SELECT DISTINCT 's', event_id, user_id, base_date, 0 FROM asset_selects
    UNION ALL SELECT DISTINCT 'p', event_id, user_id, base_date, 0 FROM playback_requests
    UNION ALL SELECT DISTINCT 'w', event_id, user_id, base_date, watched_seconds FROM video_views
)
SELECT user_id, count(*) FILTER (kind = 'v') AS impressions, count(*) FILTER (kind IN ('s', 'p')) AS clicks, count(*) FILTER (kind = 'w') AS views,
       count(DISTINCT base_date) AS active_days, min(base_date) AS first_day, max(base_date) AS last_day, CAST(sum(seconds) AS BIGINT) AS watched_seconds
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
