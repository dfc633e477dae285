WITH y AS (
  SELECT river_id, year(month) AS year, max(q) AS peak
  FROM (SELECT river_id, month, q FROM monthly WHERE lower(CAST(q AS VARCHAR)) <> 'nan')
  GROUP BY 1, 2 HAVING count(q) = 12
),
g AS (
  SELECT river_id, count(*) AS n, avg(peak) AS m, stddev_samp(peak) * sqrt(6) / pi() AS b FROM y GROUP BY 1
)
SELECT r.river_id, coalesce(n, 0) AS years,
       m - b * (0.5772156649 + ln(-ln(1 - 1 / 2.0))) AS rl2, m - b * (0.5772156649 + ln(-ln(1 - 1 / 5.0))) AS rl5,
       m - b * (0.5772156649 + ln(-ln(1 - 1 / 10.0))) AS rl10, m - b * (0.5772156649 + ln(-ln(1 - 1 / 25.0))) AS rl25,
       m - b * (0.5772156649 + ln(-ln(1 - 1 / 50.0))) AS rl50, m - b * (0.5772156649 + ln(-ln(1 - 1 / 100.0))) AS rl100
FROM (SELECT DISTINCT river_id FROM monthly) r LEFT JOIN g USING (river_id)
