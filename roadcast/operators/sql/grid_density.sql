-- Vertices per 0.01-degree cell: distinct rows, observations and incidents.
WITH d AS (SELECT DISTINCT * FROM points WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT floor(longitude / 0.01)::BIGINT AS cell_x, floor(latitude / 0.01)::BIGINT AS cell_y,
  count(*) AS n_points, count(DISTINCT (zone, polled_at, item_pos)) AS n_observations,
  count(DISTINCT incident_id) AS n_incidents
FROM d GROUP BY ALL
