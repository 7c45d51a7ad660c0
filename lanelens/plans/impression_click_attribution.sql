-- Per known user, day, lane, platform and tenant of windowed impressions (as_of 2026-02-08):
-- clicked in the same lane and tenant 0..7 days later, and the first such click day.
WITH v AS (
    SELECT DISTINCT user_id, base_date, {{lane(list_type, list_name, screen_name)}} AS lane_type,
           device_platform, distribution_tenant
    FROM lane_views
    WHERE base_date > DATE '2026-02-08' - 365 AND base_date < DATE '2026-02-08' - 7 AND user_id IS NOT NULL
),
c AS (
    SELECT user_id, distribution_tenant, {{lane(lane_type, lane_label, screen_name)}} AS lane_type, base_date
    FROM asset_selects WHERE base_date > DATE '2026-02-08' - 365
    UNION ALL
    SELECT user_id, distribution_tenant, {{lane(lane_type, lane_label, screen_name)}} AS lane_type, base_date
    FROM playback_requests WHERE base_date > DATE '2026-02-08' - 365
)
SELECT v.user_id, v.base_date, v.lane_type, v.device_platform, v.distribution_tenant,
       CASE WHEN v.user_id NOT LIKE 'JNAA%' THEN 'no' ELSE 'yes' END AS is_registered,
       min(c.base_date) IS NOT NULL AS clicked, min(c.base_date) AS first_click_date
FROM v LEFT JOIN c
  ON v.user_id = c.user_id AND v.distribution_tenant = c.distribution_tenant
 AND v.lane_type = c.lane_type AND c.base_date BETWEEN v.base_date AND v.base_date + 7
GROUP BY v.user_id, v.base_date, v.lane_type, v.device_platform, v.distribution_tenant
