-- The five worst-delay observations of each zone and day.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, incident_id, delay_seconds, magnitude_of_delay FROM points
           WHERE delay_seconds IS NOT NULL),
r AS (SELECT *, (polled_at AT TIME ZONE 'UTC')::DATE AS day,
        row_number() OVER (PARTITION BY zone, (polled_at AT TIME ZONE 'UTC')::DATE
                           ORDER BY delay_seconds DESC, polled_at, item_pos)::INT AS rank FROM o)
SELECT zone, day, rank, polled_at, item_pos, incident_id, delay_seconds, magnitude_of_delay FROM r WHERE rank <= 5
