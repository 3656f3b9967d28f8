-- Incidents per zone that reappear after more than a day unseen.
WITH t AS (SELECT DISTINCT zone, incident_id, polled_at FROM points WHERE incident_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(polled_at) OVER w IS NULL OR polled_at - lag(polled_at) OVER w > INTERVAL 24 HOUR
        THEN 1 ELSE 0 END AS s FROM t WINDOW w AS (PARTITION BY zone, incident_id ORDER BY polled_at)),
e AS (SELECT zone, incident_id, sum(s) AS episodes FROM g GROUP BY ALL)
SELECT zone, count(*) AS n_incidents, count(*) FILTER (WHERE episodes >= 2) AS n_reopened,
  count(*) FILTER (WHERE episodes >= 2) / count(*) AS reopen_share
FROM e GROUP BY zone
