WITH r AS (SELECT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, ro FROM runoff),
ends AS (SELECT batch, max(valid_time) AS m FROM r GROUP BY batch),
trimmed AS (
  SELECT r.* FROM r JOIN ends USING (batch)
  WHERE hour(ends.m) = 23 OR r.valid_time < date_trunc('day', ends.m)
),
complete AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', d.time)) AS DATE) AS month
  FROM daily d, (SELECT max(timezone('UTC', time)) AS mx FROM daily) e
  WHERE NOT (CAST(e.mx AS DATE) <> last_day(CAST(e.mx AS DATE))
             AND date_trunc('month', timezone('UTC', d.time)) = date_trunc('month', e.mx))
),
todo AS (SELECT month FROM complete EXCEPT SELECT DISTINCT month FROM monthly),
rt AS (SELECT timezone('UTC', time) AS time FROM routed),
e AS (SELECT max(timezone('UTC', time)) AS e FROM hourly),
rr AS (SELECT max(t) AS r FROM (SELECT timezone('UTC', time) AS t FROM hourly UNION ALL SELECT time FROM rt))
SELECT 'append' AS stage, e.e + INTERVAL 1 HOUR AS resume_from, (SELECT count(DISTINCT time) FROM rt WHERE time > e.e) AS pending FROM e
UNION ALL
SELECT 'route', rr.r + INTERVAL 1 HOUR, (SELECT count(DISTINCT valid_time) FROM trimmed WHERE valid_time > rr.r) FROM rr
UNION ALL
SELECT 'monthly', CAST((SELECT min(month) FROM todo) AS TIMESTAMP), (SELECT count(*) FROM todo)
