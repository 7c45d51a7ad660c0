-- Precision summary rows of the 'Full range' preset.
SELECT * FROM {{rows(recommendation_precision)}} r WHERE base_date IS NOT NULL
