-- Monthly trend of the five best lanes for tenant 'stream_at' over the full range, each lane gap-filled.
WITH r AS (
    SELECT lane_type, last_day(base_date) AS month_end, CAST(conversion_rate_pct AS DOUBLE) AS rate
    FROM {{rows(preset_full)}} x
    WHERE distribution_tenant = 'stream_at' AND lane_type IS NOT NULL AND base_date IS NOT NULL
      AND conversion_rate_pct IS NOT NULL
),
top AS (SELECT lane_type FROM r GROUP BY lane_type ORDER BY avg(rate) DESC, lane_type LIMIT 5),
m AS (SELECT lane_type, month_end, avg(rate) AS avg_conversion_rate FROM r WHERE lane_type IN (SELECT lane_type FROM top)
      GROUP BY lane_type, month_end),
s AS (SELECT lane_type, last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)),
                                                       date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
      FROM m GROUP BY lane_type)
SELECT s.lane_type, s.month_end, m.avg_conversion_rate FROM s LEFT JOIN m USING (lane_type, month_end)
