-- Exact users per month who saw one kept lane and clicked in another (as_of 2026-02-08); the overlap query estimates them.
WITH seen AS (
    SELECT DISTINCT date_trunc('month', base_date)::DATE AS month, {{lane(list_type, list_name, screen_name)}} AS seen_lane, user_id
    FROM lane_views WHERE base_date > DATE '2026-02-08' - 365 AND base_date < DATE '2026-02-08' - 7 AND user_id IS NOT NULL
),
clicked AS (
    SELECT DISTINCT date_trunc('month', base_date)::DATE AS month, {{lane(lane_type, lane_label, screen_name)}} AS clicked_lane, user_id
    FROM (FROM asset_selects UNION ALL FROM playback_requests) WHERE base_date > DATE '2026-02-08' - 365 AND user_id IS NOT NULL
),
seen_users AS (SELECT month, seen_lane, count(*) AS n FROM seen WHERE regexp_full_match(seen_lane, '[a-zA-Z_]+') GROUP BY ALL),
clicked_users AS (SELECT month, clicked_lane, count(*) AS n FROM clicked WHERE regexp_full_match(clicked_lane, '[a-zA-Z_]+') GROUP BY ALL),
common AS (SELECT month, seen_lane, clicked_lane, count(*) AS users FROM seen JOIN clicked USING (month, user_id) GROUP BY ALL)
SELECT month, seen_lane, clicked_lane, coalesce(users, 0) AS users_both, s.n - coalesce(users, 0) AS users_seen_only, c.n AS users_clicked
FROM seen_users s JOIN clicked_users c USING (month) LEFT JOIN common USING (month, seen_lane, clicked_lane)
