WITH r AS (SELECT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, ro FROM runoff),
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
)
SELECT g.river_id, g.time, coalesce(f.inflow, 0.0) AS inflow
FROM (
  SELECT w.river_id, h.time
  FROM (SELECT DISTINCT river_id FROM weights) w CROSS JOIN (SELECT DISTINCT valid_time AS time FROM ingested) h
) g
LEFT JOIN inflow f ON f.river_id = g.river_id AND f.time = g.time
