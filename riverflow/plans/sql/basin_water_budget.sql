WITH q AS (SELECT DISTINCT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM monthly),
p AS (SELECT DISTINCT river_id, hybas_id FROM basin_pairs WHERE river_id IN (SELECT river_id FROM network)),
basins_of AS (SELECT DISTINCT hybas_id FROM basin_pairs),
gates AS (
  SELECT b.hybas_id, n.river_id,
         EXISTS (SELECT 1 FROM p WHERE p.hybas_id = b.hybas_id AND p.river_id = n.river_id) AS here,
         EXISTS (SELECT 1 FROM p WHERE p.hybas_id = b.hybas_id AND p.river_id = n.ds_river_id) AS below
  FROM basins_of b CROSS JOIN network n
),
grid AS (
  SELECT g.hybas_id, m.month, g.here, q.q * date_diff('second', m.month::TIMESTAMP, (m.month + INTERVAL 1 MONTH)::TIMESTAMP) AS v
  FROM gates g CROSS JOIN (SELECT DISTINCT month FROM q) m
  LEFT JOIN q ON q.river_id = g.river_id AND q.month = m.month
  WHERE g.here <> g.below
),
sums AS (
  SELECT b.hybas_id, m.month,
         CASE WHEN count(*) FILTER (NOT here AND v IS NULL) = 0 THEN coalesce(sum(v) FILTER (NOT here), 0.0) END AS inflow,
         CASE WHEN count(*) FILTER (here AND v IS NULL) = 0 THEN coalesce(sum(v) FILTER (here), 0.0) END AS outflow
  FROM basins_of b CROSS JOIN (SELECT DISTINCT month FROM q) m LEFT JOIN grid g ON g.hybas_id = b.hybas_id AND g.month = m.month
  GROUP BY 1, 2
)
SELECT hybas_id, month, inflow, outflow, outflow - inflow AS own_yield FROM sums
