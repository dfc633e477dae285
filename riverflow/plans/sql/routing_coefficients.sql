SELECT river_id,
  (1800.0 - k * x) / (k * (1 - x) + 1800.0) AS c1,
  (1800.0 + k * x) / (k * (1 - x) + 1800.0) AS c2,
  (k * (1 - x) - 1800.0) / (k * (1 - x) + 1800.0) AS c3
FROM network
