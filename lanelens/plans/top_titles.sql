-- The 50 most shown and most watched titles of each month and tenant, redelivered events counted once.
WITH uses AS (
    SELECT 'shown' AS kind, base_date, distribution_tenant, unnest(asset_list).asset_id AS asset_id
    FROM (SELECT DISTINCT event_id, base_date, distribution_tenant, asset_list FROM lane_views)
    UNION ALL
    SELECT 'watched', base_date, distribution_tenant, coalesce(tvshow_asset_id, asset_id)
    FROM (SELECT DISTINCT event_id, base_date, distribution_tenant, tvshow_asset_id, asset_id FROM video_views WHERE content_type = 'VOD')
),
counts AS (
    SELECT kind, CAST(date_trunc('month', base_date) AS DATE) AS month, distribution_tenant, asset_id, count(*) AS title_count
    FROM uses WHERE asset_id IS NOT NULL GROUP BY ALL
)
SELECT kind, month, distribution_tenant,
       CAST(row_number() OVER (PARTITION BY kind, month, distribution_tenant ORDER BY title_count DESC, asset_id) AS INT) AS position,
       asset_id, title_count
FROM counts QUALIFY position <= 50
