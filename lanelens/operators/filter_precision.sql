-- Precision summary rows of unregistered users who watched, in tenants stream_de and stream_at.
SELECT * FROM {{rows(recommendation_precision)}} r
WHERE is_registered IN ('no') AND watched_any_recommended IN (true) AND distribution_tenant IN ('stream_de', 'stream_at')
