WITH rt AS (SELECT DISTINCT river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM routed),
fresh AS (SELECT * FROM rt WHERE time > (SELECT max(timezone('UTC', time)) FROM hourly)),
full_days AS (SELECT date_trunc('day', time) AS day FROM fresh GROUP BY 1 HAVING count(DISTINCT time) = 24)
SELECT river_id, date_trunc('day', time) AS time, avg(q) AS q
FROM fresh WHERE date_trunc('day', time) IN (SELECT day FROM full_days)
GROUP BY 1, 2
