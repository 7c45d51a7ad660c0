-- Per kept lane and days from impression to first click in the lane (as_of 2026-02-08): clicked impression
-- keys (user, day, platform, tenant) and their share of the lane's clicked keys.
WITH a AS (SELECT * FROM {{rows(impression_click_attribution)}} x
           WHERE clicked AND regexp_full_match(lane_type, '[a-zA-Z_]+')),
c AS (SELECT lane_type, CAST(datediff('day', base_date, first_click_date) AS INTEGER) AS days_to_first_click,
             CAST(count(*) AS BIGINT) AS clicked_impressions
      FROM a GROUP BY 1, 2)
SELECT lane_type, days_to_first_click, clicked_impressions,
       clicked_impressions / sum(clicked_impressions) OVER (PARTITION BY lane_type) AS share_of_lane
FROM c
