SELECT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q
FROM monthly
WHERE month BETWEEN DATE '1990-01-01' AND DATE '2019-12-01'
  AND river_id IN (SELECT river_id FROM basin_pairs)
