-- Choices of the precision filters: non-null values in byte order; the watched flag 'true' before 'false'.
WITH r AS (SELECT * FROM {{rows(recommendation_precision)}} x),
v AS (
    SELECT DISTINCT 'is_registered' AS column_name, is_registered AS value, is_registered AS k FROM r WHERE is_registered IS NOT NULL
    UNION SELECT DISTINCT 'distribution_tenant', distribution_tenant, distribution_tenant FROM r WHERE distribution_tenant IS NOT NULL
    UNION SELECT DISTINCT 'watched_any_recommended', CASE WHEN watched_any_recommended THEN 'true' ELSE 'false' END,
                          CASE WHEN watched_any_recommended THEN '0' ELSE '1' END
          FROM r WHERE watched_any_recommended IS NOT NULL
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY k) AS INTEGER) AS position
FROM v
