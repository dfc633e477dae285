WITH m AS (SELECT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM monthly),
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
clim AS (
  SELECT river_id, CAST(month(month) AS INTEGER) AS month_of_year, quantile_cont(q, [0.1, 0.25, 0.75, 0.9]) AS qs
  FROM m WHERE q IS NOT NULL AND month BETWEEN DATE '1990-01-01' AND DATE '2019-12-01'
  GROUP BY 1, 2
),
raw AS (SELECT river_id, month_of_year, qs[1] AS p10, qs[2] AS p25, qs[3] AS p75, qs[4] AS p90 FROM clim),
r1 AS (SELECT river_id, month_of_year, p10, CASE WHEN p10 >= p25 THEN p10 + 0.001 ELSE p25 END AS p25, p75, p90 FROM raw),
r2 AS (SELECT river_id, month_of_year, p10, p25, CASE WHEN p25 >= p75 THEN p25 + 0.001 ELSE p75 END AS p75, p90 FROM r1),
thr AS (SELECT river_id, month_of_year, p10, p25, p75, CASE WHEN p75 >= p90 THEN p75 + 0.001 ELSE p90 END AS p90 FROM r2)
SELECT n.river_id, n.month, n.q, CAST(CASE WHEN round(q, 6) >= round(p90, 6) THEN 5 WHEN round(q, 6) >= round(p75, 6) THEN 4
            WHEN round(q, 6) >= round(p25, 6) THEN 3 WHEN round(q, 6) >= round(p10, 6) THEN 2 ELSE 1 END AS INTEGER) AS class
FROM means n JOIN thr ON thr.river_id = n.river_id AND thr.month_of_year = month(n.month)
