WITH complete AS (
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
base AS (
  SELECT river_id, CAST(month(month) AS INTEGER) AS moy, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS v
  FROM monthly WHERE month BETWEEN DATE '1990-01-01' AND DATE '2019-12-01'
)
SELECT n.river_id, n.month, n.q, count(b.v) AS baseline_n,
  CASE WHEN count(b.v) > 0 AND n.q IS NOT NULL THEN count(CASE WHEN b.v <= n.q THEN 1 END) / count(b.v) END AS share_below
FROM means n LEFT JOIN base b ON b.river_id = n.river_id AND b.moy = month(n.month)
GROUP BY n.river_id, n.month, n.q
