-- Precision summary rows of the 'Last 30 Days' preset: [max - 29, max] of its own days, start raised to min.
WITH r AS (SELECT * FROM {{rows(recommendation_precision)}} x),
b AS (SELECT min(base_date) AS lo, max(base_date) AS hi FROM r)
SELECT r.* FROM r, b WHERE r.base_date BETWEEN greatest(b.lo, b.hi - 29) AND b.hi
