-- Top 20 lanes by weighted rate for registered users in the second half of 2025.
WITH t AS (
    SELECT lane_type, CAST(sum(distinct_user_impressions) AS BIGINT) AS total_impressions,
           CAST(sum(distinct_user_clicks) AS BIGINT) AS total_clicks
    FROM {{rows(lane_conversion_exact)}} r
    WHERE lane_type IS NOT NULL AND is_registered = 'yes' AND base_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
    GROUP BY lane_type
),
k AS (SELECT *, CASE WHEN total_impressions > 0 THEN total_clicks * 100.0 / total_impressions ELSE 0.0 END AS conversion_rate FROM t)
SELECT lane_type, total_impressions, total_clicks, conversion_rate,
       CAST(row_number() OVER (ORDER BY conversion_rate DESC, lane_type ASC) AS INTEGER) AS rank
FROM k QUALIFY rank <= 20
