SELECT vpu, river_id, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q
FROM final_states
WHERE state_time = (SELECT max(time) FROM hourly)
