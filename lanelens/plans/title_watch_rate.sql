-- Per title recommended in personalised lanes up to 2026-02-08 and tenant: users it was shown to, users who
-- watched it (as item or show) 1 to 7 days later, and the summed time of the views that did.
WITH offers AS (
    SELECT DISTINCT user_id, distribution_tenant, base_date, unnest(asset_list).asset_id AS asset_id
    FROM lane_views
    WHERE base_date > DATE '2026-02-08' - 180 AND base_date < DATE '2026-02-08' - 7
      AND {{lane(list_type, list_name, NULL)}} IN ('recoforyoulane', 'becauseyouwatchedlane', 'becauseyouwatchedlanediscovery')
),
answers AS (
    SELECT DISTINCT o.asset_id, o.distribution_tenant, o.user_id, w.event_id, w.watched_seconds
    FROM offers o JOIN video_views w
      ON w.user_id = o.user_id AND w.distribution_tenant = o.distribution_tenant
     AND w.base_date BETWEEN o.base_date + 1 AND o.base_date + 7
     AND o.asset_id IN (w.asset_id, w.tvshow_asset_id)
    WHERE w.content_type = 'VOD' AND w.base_date > DATE '2026-02-08' - 180
),
shown AS (
    SELECT asset_id, distribution_tenant, count(DISTINCT user_id) AS users
    FROM offers WHERE asset_id IS NOT NULL GROUP BY ALL
),
watched AS (
    SELECT asset_id, distribution_tenant, count(DISTINCT user_id) AS users, sum(watched_seconds) AS seconds
    FROM answers GROUP BY ALL
)
SELECT s.asset_id, s.distribution_tenant, s.users, coalesce(w.users, 0),
       CAST(CAST((20000 * coalesce(w.users, 0) + s.users) // nullif(2 * s.users, 0) AS DECIMAL(18, 0)) / 100 AS DECIMAL(18, 2)),
       CAST(coalesce(w.seconds, 0) AS BIGINT)
FROM shown s LEFT JOIN watched w ON w.asset_id = s.asset_id AND w.distribution_tenant = s.distribution_tenant
