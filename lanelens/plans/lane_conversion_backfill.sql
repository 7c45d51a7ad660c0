-- The backfilled conversion summary equals the summary computed in one run.
SELECT * FROM {{rows(lane_conversion_exact)}} r
