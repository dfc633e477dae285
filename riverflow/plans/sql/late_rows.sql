WITH r AS (SELECT DISTINCT vpu, batch, river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM routed),
h AS (SELECT river_id, timezone('UTC', time) AS time, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS archived_q FROM hourly)
SELECT r.vpu, r.batch, r.river_id, r.time, r.q, h.archived_q,
  NOT coalesce(r.q = h.archived_q OR (r.q IS NULL AND h.archived_q IS NULL), false) AS conflict
FROM r LEFT JOIN h USING (river_id, time)
WHERE r.time <= (SELECT max(timezone('UTC', time)) FROM hourly)
