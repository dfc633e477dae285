WITH RECURSIVE r AS (SELECT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, ro FROM runoff),
ends AS (SELECT batch, max(valid_time) AS m FROM r GROUP BY batch),
trimmed AS (
  SELECT r.* FROM r JOIN ends USING (batch)
  WHERE hour(ends.m) = 23 OR r.valid_time < date_trunc('day', ends.m)
),
ingested AS (SELECT DISTINCT batch, valid_time, latitude, longitude, CASE WHEN lower(CAST(ro AS VARCHAR)) = 'nan' THEN NULL ELSE ro END AS ro FROM trimmed),
inflow AS (
  SELECT w.river_id, i.valid_time AS time, sum(i.ro * coalesce(w.area_m2, 0.0) / 3600.0) AS inflow
  FROM ingested i JOIN weights w ON w.latitude = i.latitude AND w.longitude = i.longitude
  GROUP BY 1, 2
),
walk AS (
  SELECT river_id AS src, river_id AS cur, ds_river_id AS nxt FROM network
  UNION ALL
  SELECT w.src, n.river_id, n.ds_river_id FROM walk w JOIN network n ON n.river_id = w.nxt
),
own AS (
  SELECT n.river_id, coalesce(sum(f.inflow) * 3600.0, 0.0) AS own_volume
  FROM network n LEFT JOIN inflow f USING (river_id) GROUP BY n.river_id
)
SELECT o.river_id, o.own_volume, sum(s.own_volume) AS upstream_volume
FROM own o JOIN walk ON walk.cur = o.river_id JOIN own s ON s.river_id = walk.src
GROUP BY o.river_id, o.own_volume
