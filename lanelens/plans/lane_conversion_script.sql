-- Older script form of the lane conversion summary (as_of 2026-02-08): no maturity cut-off,
-- two-argument lane rules, prefix 'JNAA' labelled unregistered, no lane-name drop.
WITH v AS (
    SELECT user_id, base_date, device_platform, distribution_tenant,
           {{lane(list_type, list_name, NULL)}} AS lane_type
    FROM lane_views WHERE base_date > DATE '2026-02-08' - 365
),
c AS (
    SELECT user_id, distribution_tenant, {{lane(lane_type, lane_label, NULL)}} AS lane_type, base_date
    FROM asset_selects WHERE base_date > DATE '2026-02-08' - 365
    UNION ALL
    SELECT user_id, distribution_tenant, {{lane(lane_type, lane_label, NULL)}} AS lane_type, base_date
    FROM playback_requests WHERE base_date > DATE '2026-02-08' - 365
),
g AS (
    SELECT v.base_date, v.lane_type,
           CASE WHEN v.user_id LIKE 'JNAA%' THEN 'no' ELSE 'yes' END AS is_registered,
           v.device_platform, v.distribution_tenant,
           count(DISTINCT v.user_id) AS n_users, count(DISTINCT c.user_id) AS n_clicked
    FROM v LEFT JOIN c
      ON v.user_id = c.user_id AND v.distribution_tenant = c.distribution_tenant
     AND v.lane_type = c.lane_type AND c.base_date BETWEEN v.base_date AND v.base_date + 7
    GROUP BY ALL
)
SELECT base_date, lane_type, is_registered, device_platform, distribution_tenant,
       CAST(n_users AS BIGINT) AS distinct_user_impressions, CAST(n_clicked AS BIGINT) AS distinct_user_clicks,
       CAST(CASE WHEN n_users > 0 THEN CAST((20000 * n_clicked + n_users) // (2 * n_users) AS DECIMAL(18, 0)) / 100 END
            AS DECIMAL(18, 2)) AS conversion_rate_pct
FROM g
