-- What each user was shown in personalised lanes up to 2026-02-08, and how much of it they then watched.
-- A title that was shown counts as watched when a VOD view 1 to 7 days later names it as its item or as
-- its show; the view is credited to the show where it has one.
WITH viewings AS (
    SELECT DISTINCT user_id, distribution_tenant, base_date AS viewed_on, coalesce(tvshow_asset_id, asset_id) AS credit,
           unnest([asset_id, tvshow_asset_id]) AS title
    FROM video_views
    WHERE content_type = 'VOD' AND base_date > DATE '2026-02-08' - 180
),
offers AS (
    SELECT DISTINCT struct_pack(user_id := user_id, base_date := base_date, device_platform := device_platform,
                                distribution_tenant := distribution_tenant) AS who, unnest(asset_list).asset_id AS title
    FROM lane_views
    WHERE base_date - DATE '2026-02-08' BETWEEN -179 AND -8
      AND {{lane(list_type, list_name, NULL)}} IN ('recoforyoulane', 'becauseyouwatchedlane', 'becauseyouwatchedlanediscovery')
),
credits AS (
    SELECT o.who, list(DISTINCT s.credit) AS ids
    FROM offers o JOIN viewings s USING (title)
    WHERE s.user_id = o.who.user_id AND s.distribution_tenant = o.who.distribution_tenant
      AND s.viewed_on - o.who.base_date IN (1, 2, 3, 4, 5, 6, 7)
    GROUP BY o.who
),
sizes AS (
    SELECT o.who, count(o.title) AS shown, coalesce(max(len(c.ids)), 0) AS seen
    FROM offers o LEFT JOIN credits c ON c.who IS NOT DISTINCT FROM o.who
    GROUP BY o.who
)
SELECT who.user_id, who.base_date, who.device_platform, who.distribution_tenant, shown AS distinct_recommended,
       CAST(seen AS BIGINT) AS distinct_watched, seen > 0 AS watched_any_recommended,
       floor(CAST(100 * seen AS DOUBLE) / nullif(shown, 0) + 0.5) / 100 AS pct_watched,
       if(starts_with(coalesce(who.user_id, ''), 'JNAA'), 'no', 'yes') AS is_registered
FROM sizes
