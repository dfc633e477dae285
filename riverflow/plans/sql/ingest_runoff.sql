WITH r AS (SELECT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, ro FROM runoff),
ends AS (SELECT batch, max(valid_time) AS m FROM r GROUP BY batch),
trimmed AS (
  SELECT r.* FROM r JOIN ends USING (batch)
  WHERE hour(ends.m) = 23 OR r.valid_time < date_trunc('day', ends.m)
),
ingested AS (SELECT DISTINCT batch, valid_time, latitude, longitude, CASE WHEN lower(CAST(ro AS VARCHAR)) = 'nan' THEN NULL ELSE ro END AS ro FROM trimmed)
SELECT batch, valid_time, latitude, longitude, ro FROM ingested
