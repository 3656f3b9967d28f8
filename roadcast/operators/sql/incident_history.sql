-- One summary row per incident.
WITH o AS (SELECT DISTINCT zone, incident_id, polled_at, item_pos, start_time, delay_seconds, magnitude_of_delay
           FROM points WHERE incident_id IS NOT NULL),
f AS (SELECT zone, incident_id, start_time AS first_start,
        row_number() OVER (PARTITION BY zone, incident_id ORDER BY polled_at, item_pos DESC) AS rn FROM o)
SELECT o.zone, o.incident_id, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
  count(DISTINCT polled_at) AS n_polls, max(delay_seconds) AS max_delay, max(magnitude_of_delay) AS max_magnitude,
  any_value(f.first_start) AS first_start,
  floor(epoch_us(min(polled_at)) / 1e6 - epoch_us(any_value(f.first_start)) / 1e6)::BIGINT AS report_lag_s
FROM o JOIN f ON o.zone = f.zone AND o.incident_id = f.incident_id AND f.rn = 1
GROUP BY o.zone, o.incident_id
