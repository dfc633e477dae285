WITH RECURSIVE walk AS (
  SELECT river_id, river_id AS cur, ds_river_id AS nxt, 0 AS depth FROM network
  UNION ALL
  SELECT w.river_id, n.river_id, n.ds_river_id, w.depth + 1
  FROM walk w JOIN network n ON n.river_id = w.nxt
),
labels AS (SELECT river_id, cur AS outlet_id, depth FROM walk WHERE nxt IS NULL),
sized AS (SELECT l.*, count(*) OVER (PARTITION BY outlet_id) AS tree_size FROM labels l)
SELECT s.river_id, n.vpu, s.outlet_id, CAST(s.depth AS INTEGER) AS depth, s.tree_size
FROM sized s JOIN network n USING (river_id)
