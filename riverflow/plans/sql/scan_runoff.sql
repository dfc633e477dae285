SELECT DISTINCT batch, timezone('UTC', valid_time) AS valid_time, latitude, longitude, CASE WHEN lower(CAST(ro AS VARCHAR)) = 'nan' THEN NULL ELSE ro END AS ro
FROM runoff
