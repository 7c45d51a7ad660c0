-- Per event table and day from its first to its last one: events, deliveries beyond the first, users, last arrival.
WITH events AS (
    SELECT 'lane_views' AS source, base_date, event_id, user_id, received_at FROM lane_views
    UNION ALL SELECT 'asset_selects', base_date, event_id, user_id, received_at FROM asset_selects
    UNION ALL SELECT 'playback_requests', base_date, event_id, user_id, received_at FROM playback_requests
    UNION ALL SELECT 'video_views', base_date, event_id, user_id, received_at FROM video_views
),
days AS (
    SELECT source, CAST(unnest(generate_series(min(base_date), max(base_date), INTERVAL 1 DAY)) AS DATE) AS base_date
    FROM events GROUP BY source
)
SELECT d.source, d.base_date, count(DISTINCT event_id), count(event_id) - count(DISTINCT event_id),
       count(DISTINCT user_id), CAST(max(received_at) AS DATE)
FROM days d LEFT JOIN events e ON e.source = d.source AND e.base_date = d.base_date
GROUP BY d.source, d.base_date
