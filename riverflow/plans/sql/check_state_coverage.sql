SELECT n.vpu, (SELECT max(timezone('UTC', time)) FROM hourly) AS expected_time, count(*) AS missing_reaches
FROM network n
WHERE n.river_id NOT IN (SELECT river_id FROM final_states WHERE timezone('UTC', state_time) = (SELECT max(timezone('UTC', time)) FROM hourly))
GROUP BY n.vpu
