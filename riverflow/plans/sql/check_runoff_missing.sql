WITH r AS (SELECT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, ro FROM runoff),
ends AS (SELECT batch, max(valid_time) AS m FROM r GROUP BY batch),
trimmed AS (
  SELECT r.* FROM r JOIN ends USING (batch)
  WHERE hour(ends.m) = 23 OR r.valid_time < date_trunc('day', ends.m)
),
t AS (SELECT DISTINCT * FROM trimmed)
SELECT valid_time,
  count(DISTINCT CASE WHEN ro IS NULL OR lower(CAST(ro AS VARCHAR)) = 'nan' THEN (latitude, longitude) END) AS missing_cells,
  count(DISTINCT (latitude, longitude)) AS cells
FROM t GROUP BY valid_time
HAVING count(DISTINCT CASE WHEN ro IS NULL OR lower(CAST(ro AS VARCHAR)) = 'nan' THEN (latitude, longitude) END) > 0
