-- Announced future incidents per zone and UTC start day.
WITH o AS (
  SELECT DISTINCT zone, incident_id, polled_at, item_pos, start_time, length_meters, icon_category FROM points
  WHERE incident_id IS NOT NULL AND time_validity = 'future' AND start_time IS NOT NULL
), l AS (SELECT *, row_number() OVER (PARTITION BY zone, incident_id ORDER BY polled_at DESC, item_pos DESC) AS rn FROM o)
SELECT zone, (start_time AT TIME ZONE 'UTC')::DATE AS start_day, count(*) AS n_incidents,
  coalesce(sum(length_meters), 0) AS total_length_m, count(*) FILTER (WHERE icon_category = 8) AS n_closures
FROM l WHERE rn = 1 GROUP BY ALL
