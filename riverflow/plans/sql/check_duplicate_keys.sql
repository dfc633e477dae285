SELECT 'runoff' AS table_name, (SELECT count(*) FROM runoff) AS rows, CAST(sum(n) AS BIGINT) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT batch, valid_time, latitude, longitude, count(*) AS n FROM (SELECT DISTINCT * FROM runoff) GROUP BY batch, valid_time, latitude, longitude)
UNION ALL
SELECT 'routed' AS table_name, (SELECT count(*) FROM routed) AS rows, CAST(sum(n) AS BIGINT) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT river_id, time, count(*) AS n FROM (SELECT DISTINCT * FROM routed) GROUP BY river_id, time)
UNION ALL
SELECT 'final_states' AS table_name, (SELECT count(*) FROM final_states) AS rows, CAST(sum(n) AS BIGINT) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT state_time, river_id, count(*) AS n FROM (SELECT DISTINCT * FROM final_states) GROUP BY state_time, river_id)
UNION ALL
SELECT 'basin_pairs' AS table_name, (SELECT count(*) FROM basin_pairs) AS rows, CAST(sum(n) AS BIGINT) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT river_id, hybas_id, count(*) AS n FROM (SELECT DISTINCT * FROM basin_pairs) GROUP BY river_id, hybas_id)
UNION ALL
SELECT 'network' AS table_name, (SELECT count(*) FROM network) AS rows, CAST(sum(n) AS BIGINT) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT river_id, count(*) AS n FROM (SELECT DISTINCT * FROM network) GROUP BY river_id)
