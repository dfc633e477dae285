WITH regions AS (SELECT vpu FROM network UNION SELECT vpu FROM weights UNION SELECT vpu FROM final_states)
SELECT vpu, 'network' AS missing FROM regions WHERE vpu NOT IN (SELECT vpu FROM network)
UNION ALL SELECT vpu, 'weights' FROM regions WHERE vpu NOT IN (SELECT vpu FROM weights)
UNION ALL SELECT vpu, 'state' FROM regions
  WHERE vpu NOT IN (SELECT vpu FROM final_states WHERE timezone('UTC', state_time) = (SELECT max(t) FROM (SELECT timezone('UTC', time) AS t FROM hourly UNION ALL SELECT timezone('UTC', time) FROM routed)))
