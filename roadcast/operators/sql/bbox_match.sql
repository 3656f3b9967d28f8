-- Observations with every valid zone box holding one of their vertices.
WITH b AS ({zone_boxes})
SELECT DISTINCT p.zone, p.polled_at, p.item_pos, b.zone AS matched_zone
FROM points p JOIN b ON b.is_valid
WHERE p.longitude BETWEEN b.lon_min AND b.lon_max AND p.latitude BETWEEN b.lat_min AND b.lat_max
