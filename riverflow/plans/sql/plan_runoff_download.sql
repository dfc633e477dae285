WITH days AS (
  SELECT DISTINCT CAST(t AS DATE) AS day
  FROM (SELECT unnest(generate_series((SELECT max(timezone('UTC', time)) FROM hourly) + INTERVAL 1 HOUR, TIMESTAMP '2026-04-15 00:00:00', INTERVAL 1 DAY)) AS t)
),
plan AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
    list_sort(list(CAST(day(day) AS INTEGER))) AS days,
    'era5_' || strftime(min(day), '%Y%m%d') || '-' || strftime(max(day), '%Y%m%d') || '.nc' AS file
  FROM days GROUP BY 1, 2
)
SELECT year, month, days, [h::INTEGER for h in range(24)] AS hours, file FROM plan
WHERE file NOT IN (SELECT batch FROM runoff UNION SELECT batch FROM routed)
