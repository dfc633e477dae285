SELECT vpu, timezone('UTC', state_time) AS state_time,
  CASE WHEN timezone('UTC', state_time) = (SELECT max(timezone('UTC', time)) FROM hourly) THEN 'keep' ELSE 'stale' END AS action,
  count(DISTINCT river_id) AS reaches
FROM final_states GROUP BY 1, 2
UNION ALL
SELECT DISTINCT vpu, (SELECT max(timezone('UTC', time)) FROM hourly), 'missing', CAST(0 AS BIGINT)
FROM network
WHERE vpu NOT IN (SELECT vpu FROM final_states WHERE timezone('UTC', state_time) = (SELECT max(timezone('UTC', time)) FROM hourly))
