-- Weekly (Tuesday..Monday, labelled by the Monday) unweighted mean rate, empty weeks as null.
WITH r AS (
    SELECT CAST(date_trunc('week', base_date + 6) AS DATE) AS week_end, CAST(conversion_rate_pct AS DOUBLE) AS rate
    FROM {{rows(lane_conversion_exact)}} x
    WHERE base_date IS NOT NULL AND conversion_rate_pct IS NOT NULL
),
w AS (SELECT week_end, avg(rate) AS avg_conversion_rate FROM r GROUP BY week_end),
s AS (
    SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM w
    HAVING count(*) > 0
)
SELECT s.week_end, w.avg_conversion_rate FROM s LEFT JOIN w USING (week_end)
