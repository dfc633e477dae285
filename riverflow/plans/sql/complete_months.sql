WITH complete AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', d.time)) AS DATE) AS month
  FROM daily d, (SELECT max(timezone('UTC', time)) AS mx FROM daily) e
  WHERE NOT (CAST(e.mx AS DATE) <> last_day(CAST(e.mx AS DATE))
             AND date_trunc('month', timezone('UTC', d.time)) = date_trunc('month', e.mx))
)
SELECT month FROM complete
