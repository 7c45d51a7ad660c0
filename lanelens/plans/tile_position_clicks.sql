-- Per kept lane and tile position: titles shown there up to 2026-02-08 (one per user, day and tenant), and those
-- that the same user clicked in the lane 0 to 7 days later.
WITH tiles AS (
    SELECT {{lane(list_type, list_name, screen_name)}} AS lane_type, user_id, base_date, distribution_tenant,
           unnest(asset_list).asset_id AS asset_id, generate_subscripts(asset_list, 1) AS position
    FROM lane_views
    WHERE base_date > DATE '2026-02-08' - 365 AND base_date < DATE '2026-02-08' - 7 AND user_id IS NOT NULL
),
showings AS (
    SELECT DISTINCT * FROM tiles WHERE asset_id IS NOT NULL AND regexp_full_match(lane_type, '[A-Za-z_]+')
),
clicks AS (
    SELECT user_id, distribution_tenant, asset_id, base_date, {{lane(lane_type, lane_label, screen_name)}} AS lane_type
    FROM (FROM asset_selects UNION ALL FROM playback_requests)
)
SELECT lane_type, CAST(position AS INTEGER), count(*), count(*) FILTER (clicked),
       CAST(CAST((20000 * count(*) FILTER (clicked) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) / 100 AS DECIMAL(18, 2))
FROM (
    SELECT s.*, EXISTS (
        SELECT 1 FROM clicks c
        WHERE c.user_id = s.user_id AND c.distribution_tenant = s.distribution_tenant AND c.lane_type = s.lane_type
          AND c.asset_id = s.asset_id AND c.base_date BETWEEN s.base_date AND s.base_date + 7) AS clicked
    FROM showings s
)
GROUP BY lane_type, position
