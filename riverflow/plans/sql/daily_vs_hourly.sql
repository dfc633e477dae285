WITH h AS (
  SELECT river_id, date_trunc('day', timezone('UTC', time)) AS time, avg(CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END) AS hourly_mean, count(*) AS n
  FROM hourly GROUP BY 1, 2
),
d AS (SELECT river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS daily_q FROM daily)
SELECT river_id, time, daily_q, hourly_mean, daily_q - hourly_mean AS diff
FROM d JOIN h USING (river_id, time)
WHERE h.n = 24 AND (daily_q - hourly_mean IS NULL OR abs(daily_q - hourly_mean) > 1e-6 * greatest(1.0, abs(hourly_mean)))
