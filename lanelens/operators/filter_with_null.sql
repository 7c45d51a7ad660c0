-- Conversion summary rows of registered users on platform 'tv' or a missing platform.
SELECT * FROM {{rows(lane_conversion_exact)}} r
WHERE is_registered IN ('yes') AND (device_platform IN ('tv') OR device_platform IS NULL)
