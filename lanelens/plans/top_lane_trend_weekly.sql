-- Weekly mean rate of the five best lanes, each lane gap-filled over its own weeks.
WITH r AS (
    SELECT lane_type, CAST(date_trunc('week', base_date + 6) AS DATE) AS week_end, CAST(conversion_rate_pct AS DOUBLE) AS rate
    FROM {{rows(lane_conversion_exact)}} x
    WHERE lane_type IS NOT NULL AND base_date IS NOT NULL AND conversion_rate_pct IS NOT NULL
),
top AS (SELECT lane_type FROM r GROUP BY lane_type ORDER BY avg(rate) DESC, lane_type LIMIT 5),
w AS (SELECT lane_type, week_end, avg(rate) AS avg_conversion_rate FROM r WHERE lane_type IN (SELECT lane_type FROM top)
      GROUP BY lane_type, week_end),
s AS (SELECT lane_type, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
      FROM w GROUP BY lane_type)
SELECT s.lane_type, s.week_end, w.avg_conversion_rate FROM s LEFT JOIN w USING (lane_type, week_end)
