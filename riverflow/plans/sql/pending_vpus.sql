SELECT DISTINCT vpu FROM network
WHERE vpu NOT IN (SELECT vpu FROM final_states WHERE timezone('UTC', state_time) = TIMESTAMP '2026-03-31 23:00:00')
