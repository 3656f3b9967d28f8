-- Incidents new, cleared and continuing between consecutive polls of each zone.
WITH polls AS (
  SELECT zone, polled_at, lag(polled_at) OVER (PARTITION BY zone ORDER BY polled_at) AS prev_polled_at
  FROM (SELECT DISTINCT zone, polled_at FROM points)
), ids AS (SELECT DISTINCT zone, polled_at, incident_id FROM points WHERE incident_id IS NOT NULL)
SELECT p.zone, p.polled_at, p.prev_polled_at,
  (SELECT count(*) FROM ids c WHERE c.zone = p.zone AND c.polled_at = p.polled_at
     AND c.incident_id NOT IN (SELECT incident_id FROM ids q WHERE q.zone = p.zone AND q.polled_at = p.prev_polled_at)) AS n_new,
  (SELECT count(*) FROM ids q WHERE q.zone = p.zone AND q.polled_at = p.prev_polled_at
     AND q.incident_id NOT IN (SELECT incident_id FROM ids c WHERE c.zone = p.zone AND c.polled_at = p.polled_at)) AS n_cleared,
  (SELECT count(*) FROM ids c WHERE c.zone = p.zone AND c.polled_at = p.polled_at
     AND c.incident_id IN (SELECT incident_id FROM ids q WHERE q.zone = p.zone AND q.polled_at = p.prev_polled_at)) AS n_continuing
FROM polls p
