-- Rows of observations passing category, validity and own-box filters.
WITH b AS ({zone_boxes}),
inside AS (
  SELECT DISTINCT p.zone, p.polled_at, p.item_pos FROM points p JOIN b ON p.zone = b.zone AND b.is_valid
  WHERE p.longitude BETWEEN b.lon_min AND b.lon_max AND p.latitude BETWEEN b.lat_min AND b.lat_max
)
SELECT p.* FROM points p SEMI JOIN inside i
  ON p.zone = i.zone AND p.polled_at = i.polled_at AND p.item_pos = i.item_pos
WHERE p.icon_category IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 14) AND p.time_validity IN ('present', 'future')
