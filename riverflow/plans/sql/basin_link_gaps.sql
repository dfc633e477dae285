SELECT 'no_polygon' AS kind, hybas_id AS id FROM (SELECT DISTINCT hybas_id FROM basin_pairs) WHERE hybas_id NOT IN (SELECT hybas_id FROM basins)
UNION ALL SELECT 'no_members', hybas_id FROM (SELECT DISTINCT hybas_id FROM basins) WHERE hybas_id NOT IN (SELECT hybas_id FROM basin_pairs)
UNION ALL SELECT 'unknown_reach', river_id FROM (SELECT DISTINCT river_id FROM basin_pairs) WHERE river_id NOT IN (SELECT river_id FROM network)
UNION ALL SELECT 'two_basins', river_id FROM (SELECT DISTINCT river_id, hybas_id FROM basin_pairs) GROUP BY river_id HAVING count(*) > 1
