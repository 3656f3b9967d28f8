-- Road stretches with the most total delay, location text normalised.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, incident_id, from_location, to_location, delay_seconds FROM points),
n AS (SELECT incident_id, delay_seconds,
        lower(trim(regexp_replace(nfc_normalize(from_location), '\s+', ' ', 'g'))) AS f,
        lower(trim(regexp_replace(nfc_normalize(to_location), '\s+', ' ', 'g'))) AS t FROM o),
p AS (SELECT f AS from_location, t AS to_location, count(*) AS n_observations, count(DISTINCT incident_id) AS n_incidents,
        coalesce(sum(delay_seconds), 0) AS total_delay FROM n WHERE f <> '' AND t <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY total_delay DESC, from_location, to_location)::INT AS rank FROM p)
SELECT rank, from_location, to_location, n_observations, n_incidents, total_delay FROM r WHERE rank <= 20
