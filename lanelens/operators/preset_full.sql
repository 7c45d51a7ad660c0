-- Conversion summary rows of the 'Full range' preset.
SELECT * FROM {{rows(lane_conversion_exact)}} r WHERE base_date IS NOT NULL
