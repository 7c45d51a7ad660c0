-- Exact distinct users per week (Tuesday..Monday, labelled by the Monday) and kept lane (as_of 2026-02-08);
-- the weekly reach query estimates these counts.
SELECT CAST(date_trunc('week', base_date + 6) AS DATE) AS week_end, lane_type,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_reached
FROM {{rows(impression_click_attribution)}} x
WHERE regexp_full_match(lane_type, '[a-zA-Z_]+')
GROUP BY 1, 2
