WITH y AS (
  SELECT river_id, year(month) AS year, round(sum(q), 6) / 12 AS flow
  FROM (SELECT river_id, month, q FROM monthly WHERE lower(CAST(q AS VARCHAR)) <> 'nan')
  GROUP BY 1, 2 HAVING count(q) = 12
),
pairs AS (
  SELECT a.river_id, (b.flow - a.flow) / (b.year - a.year) AS slope, sign(b.flow - a.flow) AS rise
  FROM y a JOIN y b ON a.river_id = b.river_id AND a.year < b.year
),
p AS (SELECT river_id, median(slope) AS slope, sum(rise) AS s FROM pairs GROUP BY 1),
ties AS (
  SELECT river_id, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied
  FROM (SELECT river_id, flow, count(*) AS t FROM y GROUP BY 1, 2) GROUP BY 1
),
scored AS (
  SELECT river_id, n, slope, CASE WHEN s > 0 THEN (s - 1) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18.0)
                                  WHEN s < 0 THEN (s + 1) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18.0)
                                  WHEN s = 0 THEN 0.0 END AS z
  FROM ties LEFT JOIN p USING (river_id)
)
SELECT r.river_id, coalesce(n, 0) AS years, slope, z,
       CASE WHEN z >= 1.96 THEN 'up' WHEN z <= -1.96 THEN 'down' WHEN z IS NOT NULL THEN 'none' END AS trend
FROM (SELECT DISTINCT river_id FROM monthly) r LEFT JOIN scored USING (river_id)
