WITH rt AS (SELECT DISTINCT river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM routed)
SELECT river_id, time, q FROM rt WHERE time > (SELECT max(timezone('UTC', time)) FROM hourly)
