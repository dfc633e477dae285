WITH rt AS (SELECT DISTINCT river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM routed)
SELECT 'archived_time' AS kind, CAST(NULL AS BIGINT) AS river_id, time FROM (SELECT DISTINCT time FROM rt) WHERE time <= (SELECT max(timezone('UTC', time)) FROM hourly)
UNION ALL SELECT 'conflict', river_id, time FROM rt GROUP BY river_id, time HAVING count(*) > 1
UNION ALL SELECT 'extra_reach', river_id, CAST(NULL AS TIMESTAMP) FROM (SELECT DISTINCT river_id FROM rt) WHERE river_id NOT IN (SELECT river_id FROM hourly)
UNION ALL SELECT 'missing_reach', river_id, CAST(NULL AS TIMESTAMP) FROM (SELECT DISTINCT river_id FROM hourly) WHERE river_id NOT IN (SELECT river_id FROM rt)
