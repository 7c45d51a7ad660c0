-- Summary table after a run for 2026-01-01 on an empty table, then a run for 2026-02-08: all rows of the
-- second run plus the rows of the first run on days at or before 2026-02-08 - 365.
WITH v AS (
    SELECT user_id, base_date, device_platform, distribution_tenant,
           {{lane(list_type, list_name, screen_name)}} AS lane_type
    FROM lane_views
    WHERE base_date > DATE '2026-01-01' - 365 AND base_date < DATE '2026-01-01' - 7
      AND base_date <= DATE '2026-02-08' - 365
),
c AS (
    SELECT user_id, distribution_tenant, {{lane(lane_type, lane_label, screen_name)}} AS lane_type, base_date
    FROM asset_selects WHERE base_date > DATE '2026-01-01' - 365
    UNION ALL
    SELECT user_id, distribution_tenant, {{lane(lane_type, lane_label, screen_name)}} AS lane_type, base_date
    FROM playback_requests WHERE base_date > DATE '2026-01-01' - 365
),
g AS (
    SELECT v.base_date, v.lane_type, CASE WHEN v.user_id NOT LIKE 'JNAA%' THEN 'no' ELSE 'yes' END AS is_registered,
           v.device_platform, v.distribution_tenant,
           count(DISTINCT v.user_id) AS n_users, count(DISTINCT c.user_id) AS n_clicked
    FROM v LEFT JOIN c
      ON v.user_id = c.user_id AND v.distribution_tenant = c.distribution_tenant
     AND v.lane_type = c.lane_type AND c.base_date BETWEEN v.base_date AND v.base_date + 7
    GROUP BY ALL
),
older AS (
    SELECT base_date, lane_type, is_registered, device_platform, distribution_tenant,
           CAST(n_users AS BIGINT) AS distinct_user_impressions, CAST(n_clicked AS BIGINT) AS distinct_user_clicks,
           CAST(CASE WHEN n_users > 0 THEN CAST((20000 * n_clicked + n_users) // (2 * n_users) AS DECIMAL(18, 0)) / 100 END
                AS DECIMAL(18, 2)) AS conversion_rate_pct
    FROM g WHERE regexp_full_match(lane_type, '[a-zA-Z_]+')
)
SELECT * FROM {{rows(lane_conversion_exact)}} r
UNION ALL
SELECT * FROM older
