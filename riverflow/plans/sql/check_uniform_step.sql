SELECT 'hourly' AS archive, prev_time, time, gap FROM (
  SELECT prev_time, time, CAST(epoch(time) - epoch(prev_time) AS BIGINT) AS gap,
         first_value(CAST(epoch(time) - epoch(prev_time) AS BIGINT)) OVER (ORDER BY time) AS first_gap
  FROM (SELECT time, lag(time) OVER (ORDER BY time) AS prev_time FROM (SELECT DISTINCT timezone('UTC', time) AS time FROM hourly))
  WHERE prev_time IS NOT NULL
) WHERE gap <> first_gap
UNION ALL
SELECT 'daily' AS archive, prev_time, time, gap FROM (
  SELECT prev_time, time, CAST(epoch(time) - epoch(prev_time) AS BIGINT) AS gap,
         first_value(CAST(epoch(time) - epoch(prev_time) AS BIGINT)) OVER (ORDER BY time) AS first_gap
  FROM (SELECT time, lag(time) OVER (ORDER BY time) AS prev_time FROM (SELECT DISTINCT timezone('UTC', time) AS time FROM daily))
  WHERE prev_time IS NOT NULL
) WHERE gap <> first_gap
