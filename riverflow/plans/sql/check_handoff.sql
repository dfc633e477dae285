SELECT (SELECT max(t) FROM (SELECT timezone('UTC', time) AS t FROM hourly UNION ALL SELECT timezone('UTC', time) FROM routed)) AS last_archived, (SELECT min(timezone('UTC', valid_time)) FROM runoff) AS first_runoff,
  (SELECT min(timezone('UTC', valid_time)) FROM runoff) - INTERVAL 1 HOUR = (SELECT max(t) FROM (SELECT timezone('UTC', time) AS t FROM hourly UNION ALL SELECT timezone('UTC', time) FROM routed)) AS ok
