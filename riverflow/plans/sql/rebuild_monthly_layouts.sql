SELECT river_id, month, CASE WHEN lower(CAST(q AS VARCHAR)) = 'nan' THEN NULL ELSE q END AS q FROM monthly
