-- Versions of each incident: a new one whenever tracked attributes change.
WITH o AS (
  SELECT DISTINCT zone, incident_id, polled_at, item_pos, icon_category, magnitude_of_delay, start_time, end_time,
    delay_seconds, time_validity FROM points WHERE incident_id IS NOT NULL
), c AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN true
    ELSE NOT (icon_category IS NOT DISTINCT FROM lag(icon_category) OVER w
      AND magnitude_of_delay IS NOT DISTINCT FROM lag(magnitude_of_delay) OVER w
      AND start_time IS NOT DISTINCT FROM lag(start_time) OVER w
      AND end_time IS NOT DISTINCT FROM lag(end_time) OVER w
      AND delay_seconds IS NOT DISTINCT FROM lag(delay_seconds) OVER w
      AND time_validity IS NOT DISTINCT FROM lag(time_validity) OVER w) END AS is_new
  FROM o WINDOW w AS (PARTITION BY zone, incident_id ORDER BY polled_at, item_pos)
), v AS (
  SELECT *, row_number() OVER (PARTITION BY zone, incident_id ORDER BY polled_at, item_pos)::INT AS version
  FROM c WHERE is_new
)
SELECT zone, incident_id, version, polled_at AS valid_from,
  lead(polled_at) OVER (PARTITION BY zone, incident_id ORDER BY version) AS valid_to,
  lead(polled_at) OVER (PARTITION BY zone, incident_id ORDER BY version) IS NULL AS is_current,
  icon_category, magnitude_of_delay, start_time, end_time, delay_seconds, time_validity
FROM v
