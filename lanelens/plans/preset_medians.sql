-- The lower median of all watch shares and conversion rates in each date preset, per tenant.
WITH measured AS (
    SELECT 'watch_share' AS measure, base_date, distribution_tenant, CAST(pct_watched AS DOUBLE) AS v FROM {{rows(user_recommendation_share)}} s
    UNION ALL
    SELECT 'conversion_rate', base_date, distribution_tenant, CAST(conversion_rate_pct AS DOUBLE) FROM {{rows(lane_conversion_exact)}} c
),
presets (preset, days) AS (VALUES ('Last 7 Days', 7), ('Last 30 Days', 30), ('Last 90 Days', 90), ('Full range', 100000)),
latest AS (SELECT measure, max(base_date) AS last_day FROM measured GROUP BY measure)
SELECT measure, preset, distribution_tenant, count(*) AS value_count, quantile_disc(v, 0.5) AS median_value
FROM measured JOIN latest USING (measure) JOIN presets ON date_diff('day', base_date, last_day) < days
WHERE v IS NOT NULL
GROUP BY measure, preset, distribution_tenant
