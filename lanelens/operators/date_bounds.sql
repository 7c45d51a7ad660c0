-- Earliest and latest day of the conversion summary.
SELECT min(base_date) AS min_date, max(base_date) AS max_date FROM {{rows(lane_conversion_exact)}} r
