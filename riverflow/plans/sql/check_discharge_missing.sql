WITH recent AS (SELECT river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM hourly WHERE timezone('UTC', time) >= TIMESTAMP '2026-01-25 00:00:00'),
steps AS (SELECT count(DISTINCT time) AS n FROM recent),
present AS (SELECT river_id, count(q) AS present FROM recent GROUP BY river_id)
SELECT r.river_id, coalesce(p.present, 0) AS present, steps.n AS expected
FROM (SELECT DISTINCT river_id FROM hourly) r LEFT JOIN present p USING (river_id), steps
WHERE coalesce(p.present, 0) < steps.n
