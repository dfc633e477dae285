WITH d AS (
  SELECT river_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month,
         CAST(timezone('UTC', time) AS DATE) AS day, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q
  FROM daily
),
full_months AS (
  SELECT month FROM (SELECT DISTINCT month, day FROM d) GROUP BY month HAVING count(*) = day(last_day(month))
),
dm AS (SELECT river_id, month, avg(q) AS daily_mean FROM d WHERE month IN (SELECT month FROM full_months) GROUP BY 1, 2),
mm AS (SELECT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS monthly_q FROM monthly)
SELECT river_id, month, monthly_q, daily_mean, monthly_q - daily_mean AS diff
FROM mm JOIN dm USING (river_id, month)
WHERE monthly_q - daily_mean IS NULL OR abs(monthly_q - daily_mean) > 1e-6 * greatest(1.0, abs(daily_mean))
