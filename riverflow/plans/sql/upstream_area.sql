WITH RECURSIVE walk AS (
  SELECT river_id AS src, river_id AS cur, ds_river_id AS nxt FROM network
  UNION ALL
  SELECT w.src, n.river_id, n.ds_river_id FROM walk w JOIN network n ON n.river_id = w.nxt
),
own AS (
  SELECT n.river_id, coalesce(sum(coalesce(w.area_m2, 0.0)), 0.0) AS own_area
  FROM network n LEFT JOIN weights w USING (river_id) GROUP BY n.river_id
)
SELECT o.river_id, o.own_area, sum(s.own_area) AS total_area, count(*) - 1 AS upstream_reaches
FROM own o JOIN walk ON walk.cur = o.river_id JOIN own s ON s.river_id = walk.src
GROUP BY o.river_id, o.own_area
