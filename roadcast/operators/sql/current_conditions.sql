-- Incidents in effect at the latest poll instant of the table.
WITH cutoff AS (SELECT max(polled_at) AS t FROM points),
o AS (
  SELECT DISTINCT zone, incident_id, polled_at, item_pos, icon_category, magnitude_of_delay, start_time, end_time,
    delay_seconds, length_meters, from_location, to_location
  FROM points, cutoff WHERE incident_id IS NOT NULL AND polled_at <= cutoff.t
), l AS (
  SELECT *, row_number() OVER (PARTITION BY zone, incident_id ORDER BY polled_at DESC, item_pos DESC) AS rn FROM o
)
SELECT zone, incident_id, polled_at, item_pos, icon_category, magnitude_of_delay, start_time, end_time,
  delay_seconds, length_meters, from_location, to_location
FROM l, cutoff WHERE rn = 1 AND start_time IS NOT NULL AND start_time <= cutoff.t AND (end_time IS NULL OR end_time > cutoff.t)
