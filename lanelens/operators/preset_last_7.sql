-- Conversion summary rows of the 'Last 7 Days' preset: [max - 6, max] of its own days, start raised to min.
WITH r AS (SELECT * FROM {{rows(lane_conversion_exact)}} x),
b AS (SELECT min(base_date) AS lo, max(base_date) AS hi FROM r)
SELECT r.* FROM r, b WHERE r.base_date BETWEEN greatest(b.lo, b.hi - 6) AND b.hi
