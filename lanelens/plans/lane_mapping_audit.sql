-- Every raw lane triple of impressions and clicks (all days) with volumes, standardized lane and kept flag.
WITH e AS (
    SELECT list_type AS raw_type, list_name AS raw_name, screen_name, 1 AS imp, 0 AS clk FROM lane_views
    UNION ALL SELECT lane_type, lane_label, screen_name, 0, 1 FROM asset_selects
    UNION ALL SELECT lane_type, lane_label, screen_name, 0, 1 FROM playback_requests
),
t AS (
    SELECT raw_type, raw_name, screen_name, CAST(sum(imp) AS BIGINT) AS impressions, CAST(sum(clk) AS BIGINT) AS clicks
    FROM e GROUP BY raw_type, raw_name, screen_name
)
SELECT raw_type, raw_name, screen_name, impressions, clicks,
       {{lane(raw_type, raw_name, screen_name)}} AS lane_type,
       coalesce(regexp_full_match({{lane(raw_type, raw_name, screen_name)}}, '[a-zA-Z_]+'), false) AS kept
FROM t
