-- Monthly unweighted mean rate labelled by month end, empty months as null.
WITH r AS (
    SELECT last_day(base_date) AS month_end, CAST(conversion_rate_pct AS DOUBLE) AS rate
    FROM {{rows(lane_conversion_exact)}} x
    WHERE base_date IS NOT NULL AND conversion_rate_pct IS NOT NULL
),
m AS (SELECT month_end, avg(rate) AS avg_conversion_rate FROM r GROUP BY month_end),
s AS (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                                INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM m HAVING count(*) > 0
)
SELECT s.month_end, m.avg_conversion_rate FROM s LEFT JOIN m USING (month_end)
