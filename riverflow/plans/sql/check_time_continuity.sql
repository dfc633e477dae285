WITH r AS (SELECT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, ro FROM runoff),
ends AS (SELECT batch, max(valid_time) AS m FROM r GROUP BY batch),
trimmed AS (
  SELECT r.* FROM r JOIN ends USING (batch)
  WHERE hour(ends.m) = 23 OR r.valid_time < date_trunc('day', ends.m)
),
arch AS (SELECT DISTINCT timezone('UTC', time) AS time FROM (SELECT time FROM hourly UNION ALL SELECT time FROM routed)),
bt AS (SELECT DISTINCT batch, valid_time AS time FROM trimmed),
firsts AS (SELECT batch, row_number() OVER (ORDER BY min(time), batch) AS part FROM bt GROUP BY batch),
seq AS (SELECT 0 AS part, time FROM arch UNION ALL SELECT f.part, bt.time FROM bt JOIN firsts f USING (batch)),
steps AS (
  SELECT lag(time) OVER (ORDER BY part, time) AS prev_time, time,
         row_number() OVER (ORDER BY part, time) AS rn
  FROM seq
),
gaps AS (SELECT prev_time, time, CAST(epoch(time) - epoch(prev_time) AS BIGINT) AS gap, rn FROM steps WHERE prev_time IS NOT NULL)
SELECT prev_time, time, gap FROM gaps WHERE gap <> (SELECT gap FROM gaps ORDER BY rn LIMIT 1)
