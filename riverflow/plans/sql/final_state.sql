WITH r AS (SELECT DISTINCT vpu, river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM routed)
SELECT vpu, time AS state_time, river_id, q FROM r WHERE time = (SELECT max(time) FROM r)
