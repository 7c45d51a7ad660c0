-- Lane conversion summary (as_of 2026-02-08) with exact distinct counts and valid lane names only.
SELECT * FROM {{rows(lane_conversion_groups)}} g
WHERE regexp_full_match(lane_type, '[a-zA-Z_]+')
