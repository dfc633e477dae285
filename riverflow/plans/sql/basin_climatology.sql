WITH pairs AS (SELECT DISTINCT river_id, hybas_id FROM basin_pairs),
m AS (SELECT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM monthly),
sums AS (SELECT p.hybas_id, m.month, sum(m.q) AS q FROM m JOIN pairs p USING (river_id) GROUP BY 1, 2),
flow AS (
  SELECT b.hybas_id, t.month, coalesce(s.q, 0.0) AS q
  FROM (SELECT DISTINCT hybas_id FROM pairs) b
  CROSS JOIN (SELECT DISTINCT month FROM m) t
  LEFT JOIN sums s ON s.hybas_id = b.hybas_id AND s.month = t.month
),
clim AS (
  SELECT hybas_id, CAST(month(month) AS INTEGER) AS month_of_year,
         quantile_cont(q, [0.1, 0.25, 0.75, 0.9]) AS qs
  FROM flow
  WHERE month BETWEEN DATE '1990-01-01' AND DATE '2019-12-01'
  GROUP BY 1, 2
),
raw AS (SELECT hybas_id, month_of_year, qs[1] AS p10, qs[2] AS p25, qs[3] AS p75, qs[4] AS p90 FROM clim)
SELECT hybas_id, month_of_year, CAST(l.level AS DOUBLE) AS level, l.q AS q
FROM raw, LATERAL (VALUES (0.1, p10), (0.25, p25), (0.75, p75), (0.9, p90)) AS l(level, q)
