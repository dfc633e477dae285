WITH present AS (
  SELECT r.batch, n.vpu, count(DISTINCT r.river_id) AS n FROM routed r JOIN network n USING (river_id) GROUP BY 1, 2
),
sizes AS (SELECT vpu, count(*) AS size FROM network GROUP BY vpu)
SELECT b.batch, s.vpu, s.size - coalesce(p.n, 0) AS missing_reaches
FROM (SELECT DISTINCT batch FROM routed) b CROSS JOIN sizes s
LEFT JOIN present p ON p.batch = b.batch AND p.vpu = s.vpu
WHERE s.size - coalesce(p.n, 0) > 0
