WITH t AS (SELECT max(timezone('UTC', state_time)) AS t FROM final_states),
s AS (SELECT river_id, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM final_states, t WHERE timezone('UTC', state_time) = t.t)
SELECT 'Qinit_' || strftime(t.t, '%Y%m%d') || '00' AS init_label, n.vpu, CAST(n.river_id AS INTEGER) AS rivid, t.t AS time,
  CASE WHEN s.q < 0 THEN 0.0 ELSE s.q END AS qout, 0.0 AS lat, 0.0 AS lon
FROM network n CROSS JOIN t LEFT JOIN s USING (river_id)
