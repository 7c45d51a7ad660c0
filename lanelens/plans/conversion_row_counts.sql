-- Conversion summary rows produced, dropped for an invalid lane name, and kept (as_of 2026-02-08).
SELECT CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(lane_type, '[a-zA-Z_]+'), false)) AS BIGINT) AS rows_dropped,
       CAST(count(*) FILTER (WHERE coalesce(regexp_full_match(lane_type, '[a-zA-Z_]+'), false)) AS BIGINT) AS rows_kept
FROM {{rows(lane_conversion_groups)}} g
