-- Observations whose vertices fall in two or more zone boxes.
WITH b AS ({zone_boxes}),
m AS (
  SELECT p.zone, p.polled_at, p.item_pos, b.zone AS matched_zone, min(p.incident_id) AS incident_id
  FROM points p JOIN b ON b.is_valid
  WHERE p.longitude BETWEEN b.lon_min AND b.lon_max AND p.latitude BETWEEN b.lat_min AND b.lat_max
  GROUP BY ALL
)
SELECT zone, polled_at, item_pos, min(incident_id) AS incident_id, count(*)::INT AS n_zones,
       list_sort(list(matched_zone)) AS matched_zones
FROM m GROUP BY ALL HAVING count(*) >= 2
