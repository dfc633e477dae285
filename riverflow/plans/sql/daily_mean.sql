SELECT river_id, date_trunc('day', timezone('UTC', time)) AS time, avg(CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END) AS q
FROM hourly
GROUP BY 1, 2
