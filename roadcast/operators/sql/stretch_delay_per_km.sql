-- Delay per kilometre of stated length, per normalised road stretch and week.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, from_location, to_location, delay_seconds, length_meters
           FROM points),
n AS (SELECT lower(trim(regexp_replace(nfc_normalize(from_location), '\s+', ' ', 'g'))) AS from_location,
        lower(trim(regexp_replace(nfc_normalize(to_location), '\s+', ' ', 'g'))) AS to_location,
        date_trunc('week', (polled_at AT TIME ZONE 'UTC')::DATE)::DATE AS week_start, delay_seconds, length_meters
      FROM o WHERE length_meters > 0)
SELECT from_location, to_location, week_start, count(*) AS n_observations,
  coalesce(sum(delay_seconds), 0) AS total_delay, sum(length_meters) / 1000.0 AS total_km,
  coalesce(sum(delay_seconds), 0) / (sum(length_meters) / 1000.0) AS delay_per_km
FROM n WHERE from_location <> '' AND to_location <> '' GROUP BY ALL
