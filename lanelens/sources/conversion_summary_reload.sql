-- Saved conversion summary read back for days 2025-10-01 to 2025-12-31.
SELECT * FROM {{rows(lane_conversion_exact)}} r WHERE base_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
