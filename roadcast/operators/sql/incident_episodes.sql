-- Episodes of each incident split by gaps of more than six hours.
WITH t AS (SELECT DISTINCT zone, incident_id, polled_at FROM points WHERE incident_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(polled_at) OVER w IS NULL OR polled_at - lag(polled_at) OVER w > INTERVAL 6 HOUR
    THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY zone, incident_id ORDER BY polled_at)
), e AS (SELECT *, sum(s) OVER (PARTITION BY zone, incident_id ORDER BY polled_at)::INT AS episode FROM g)
SELECT zone, incident_id, episode, min(polled_at) AS first_polled, max(polled_at) AS last_polled, count(*) AS n_polls
FROM e GROUP BY ALL
