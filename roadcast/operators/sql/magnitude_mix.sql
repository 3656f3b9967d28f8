-- Weekly share of each delay magnitude per zone.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, magnitude_of_delay FROM points),
w AS (SELECT *, date_trunc('week', (polled_at AT TIME ZONE 'UTC')::DATE)::DATE AS week_start FROM o),
c AS (SELECT zone, week_start, magnitude_of_delay, count(*) AS n_observations FROM w GROUP BY ALL)
SELECT *, n_observations / sum(n_observations) OVER (PARTITION BY zone, week_start) AS share FROM c
