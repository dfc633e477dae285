WITH pairs AS (SELECT DISTINCT river_id, hybas_id FROM basin_pairs),
m AS (SELECT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM monthly),
sums AS (SELECT p.hybas_id, m.month, sum(m.q) AS q FROM m JOIN pairs p USING (river_id) GROUP BY 1, 2),
flow AS (
  SELECT b.hybas_id, t.month, coalesce(s.q, 0.0) AS q
  FROM (SELECT DISTINCT hybas_id FROM pairs) b
  CROSS JOIN (SELECT DISTINCT month FROM m) t
  LEFT JOIN sums s ON s.hybas_id = b.hybas_id AND s.month = t.month
)
SELECT hybas_id, month, q FROM flow
