-- Conversion summary rows with 2025-11-01 <= base_date <= 2025-11-30.
SELECT * FROM {{rows(lane_conversion_exact)}} r WHERE base_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
