-- The conversion summary after morning runs from 2026-01-05 to 2026-02-08, as computed in one go
-- from all events received before the last one.
WITH seen AS (
    SELECT user_id, base_date, device_platform, distribution_tenant, {{lane(list_type, list_name, screen_name)}} AS lane_type
    FROM lane_views
    WHERE received_at < TIMESTAMP '2026-02-08' AND base_date > DATE '2026-01-05' - 365 AND base_date < DATE '2026-02-08' - 7
),
clicks AS (
    SELECT user_id, distribution_tenant, base_date, {{lane(lane_type, lane_label, screen_name)}} AS lane_type
    FROM (FROM asset_selects UNION ALL FROM playback_requests) WHERE received_at < TIMESTAMP '2026-02-08'
),
counts AS (
    SELECT s.base_date, s.lane_type, if(s.user_id NOT LIKE 'JNAA%', 'no', 'yes') AS is_registered, s.device_platform,
           s.distribution_tenant, count(DISTINCT s.user_id) AS users, count(DISTINCT c.user_id) AS clicked
    FROM seen s LEFT JOIN clicks c
      ON c.user_id = s.user_id AND c.distribution_tenant = s.distribution_tenant AND c.lane_type = s.lane_type
     AND c.base_date BETWEEN s.base_date AND s.base_date + 7
    WHERE regexp_full_match(s.lane_type, '[A-Za-z_]+')
    GROUP BY ALL
)
SELECT *, CAST(CAST((20000 * clicked + users) // nullif(2 * users, 0) AS DECIMAL(18, 0)) / 100 AS DECIMAL(18, 2))
FROM counts
