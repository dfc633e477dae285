SELECT river_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, avg(CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END) AS q
FROM daily
GROUP BY 1, 2
