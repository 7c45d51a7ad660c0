-- Earliest and latest day of the precision summary.
SELECT min(base_date) AS min_date, max(base_date) AS max_date FROM {{rows(recommendation_precision)}} r
