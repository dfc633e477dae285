SELECT DISTINCT vpu, timezone('UTC', state_time) AS state_time,
  timezone('UTC', state_time) = (SELECT max(timezone('UTC', time)) FROM hourly) AS keep,
  CASE WHEN timezone('UTC', state_time) = (SELECT max(timezone('UTC', time)) FROM hourly) THEN 'current'
       WHEN timezone('UTC', state_time) < (SELECT max(timezone('UTC', time)) FROM hourly) THEN 'older' ELSE 'newer' END AS relation
FROM final_states
