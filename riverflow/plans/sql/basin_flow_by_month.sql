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
raw AS (SELECT hybas_id, month_of_year, qs[1] AS p10, qs[2] AS p25, qs[3] AS p75, qs[4] AS p90 FROM clim),
r1 AS (SELECT hybas_id, month_of_year, p10, CASE WHEN p10 >= p25 THEN p10 + 0.001 ELSE p25 END AS p25, p75, p90 FROM raw),
r2 AS (SELECT hybas_id, month_of_year, p10, p25, CASE WHEN p25 >= p75 THEN p25 + 0.001 ELSE p75 END AS p75, p90 FROM r1),
thr AS (SELECT hybas_id, month_of_year, p10, p25, p75, CASE WHEN p75 >= p90 THEN p75 + 0.001 ELSE p90 END AS p90 FROM r2),
complete AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', d.time)) AS DATE) AS month
  FROM daily d, (SELECT max(timezone('UTC', time)) AS mx FROM daily) e
  WHERE NOT (CAST(e.mx AS DATE) <> last_day(CAST(e.mx AS DATE))
             AND date_trunc('month', timezone('UTC', d.time)) = date_trunc('month', e.mx))
),
todo AS (SELECT month FROM complete EXCEPT SELECT DISTINCT month FROM monthly),
means AS (
  SELECT river_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, avg(CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END) AS q
  FROM daily
  WHERE CAST(date_trunc('month', timezone('UTC', time)) AS DATE) IN (SELECT month FROM todo)
  GROUP BY 1, 2
),
new_sums AS (SELECT p.hybas_id, n.month, sum(n.q) AS q FROM means n JOIN pairs p USING (river_id) GROUP BY 1, 2),
new_flow AS (
  SELECT b.hybas_id, t.month, coalesce(s.q, 0.0) AS q
  FROM (SELECT DISTINCT hybas_id FROM pairs) b CROSS JOIN todo t
  LEFT JOIN new_sums s ON s.hybas_id = b.hybas_id AND s.month = t.month
),
labelled AS (SELECT hybas_id, strftime(month, '%Y-%m-01') AS m, q FROM new_flow)
PIVOT labelled ON m USING first(q) GROUP BY hybas_id
