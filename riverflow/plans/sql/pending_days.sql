SELECT DISTINCT CAST(t AS DATE) AS day
FROM (SELECT unnest(generate_series((SELECT max(timezone('UTC', time)) FROM hourly) + INTERVAL 1 HOUR, TIMESTAMP '2026-04-15 00:00:00', INTERVAL 1 DAY)) AS t)
