SELECT 'hourly' AS archive, min(timezone('UTC', time)) AS first, max(timezone('UTC', time)) AS last, count(DISTINCT time) AS steps FROM hourly
UNION ALL SELECT 'daily', min(timezone('UTC', time)), max(timezone('UTC', time)), count(DISTINCT time) FROM daily
UNION ALL SELECT 'monthly', min(CAST(month AS TIMESTAMP)), max(CAST(month AS TIMESTAMP)), count(DISTINCT month) FROM monthly
UNION ALL SELECT 'routed', min(timezone('UTC', time)), max(timezone('UTC', time)), count(DISTINCT time) FROM routed
