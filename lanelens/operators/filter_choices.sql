-- Choices of the conversion filters, nulls offered as 'None', numbered in byte order per column.
WITH r AS (SELECT * FROM {{rows(lane_conversion_exact)}} x),
v AS (
    SELECT DISTINCT 'lane_type' AS column_name, coalesce(lane_type, 'None') AS value FROM r
    UNION SELECT DISTINCT 'is_registered', coalesce(is_registered, 'None') FROM r
    UNION SELECT DISTINCT 'device_platform', coalesce(device_platform, 'None') FROM r
    UNION SELECT DISTINCT 'distribution_tenant', coalesce(distribution_tenant, 'None') FROM r
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS position
FROM v
