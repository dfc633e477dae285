WITH RECURSIVE walk AS (
  SELECT river_id, river_id AS cur, ds_river_id AS nxt, 0 AS depth FROM network
  UNION ALL
  SELECT w.river_id, n.river_id, n.ds_river_id, w.depth + 1
  FROM walk w JOIN network n ON n.river_id = w.nxt
),
labels AS (SELECT river_id, cur AS outlet_id, depth FROM walk WHERE nxt IS NULL),
sized AS (SELECT l.*, count(*) OVER (PARTITION BY outlet_id) AS tree_size FROM labels l),
per AS (SELECT vpu, count(*) AS reaches, count(*) FILTER (WHERE ds_river_id IS NULL) AS outlets FROM network GROUP BY vpu),
dep AS (SELECT n.vpu, max(s.depth) AS max_depth, max(s.tree_size) AS largest_tree FROM sized s JOIN network n USING (river_id) GROUP BY n.vpu),
cells AS (SELECT vpu, count(DISTINCT (latitude, longitude)) AS cells FROM weights GROUP BY vpu),
st AS (SELECT vpu, count(DISTINCT state_time) AS state_times FROM final_states GROUP BY vpu)
SELECT per.vpu, per.reaches, per.outlets, CAST(dep.max_depth AS INTEGER) AS max_depth, dep.largest_tree,
  coalesce(cells.cells, 0) AS cells, coalesce(st.state_times, 0) AS state_times
FROM per LEFT JOIN dep USING (vpu) LEFT JOIN cells USING (vpu) LEFT JOIN st USING (vpu)
