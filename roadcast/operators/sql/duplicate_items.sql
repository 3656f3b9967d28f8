-- Incidents reported at two or more positions of one poll.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, incident_id FROM points WHERE incident_id IS NOT NULL)
SELECT zone, polled_at, incident_id, count(*)::INT AS n_items, list_sort(list(item_pos)) AS positions
FROM o GROUP BY ALL HAVING count(*) >= 2
