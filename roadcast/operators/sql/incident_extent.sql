-- Extent and centre of each observation's complete vertices.
WITH v AS (
  SELECT DISTINCT zone, polled_at, item_pos, point_index, longitude, latitude FROM points
), o AS (SELECT DISTINCT zone, polled_at, item_pos FROM points),
c AS (SELECT * FROM v WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT o.zone, o.polled_at, o.item_pos, count(c.point_index)::INT AS n_vertices,
  min(c.longitude) AS min_lon, max(c.longitude) AS max_lon, min(c.latitude) AS min_lat, max(c.latitude) AS max_lat,
  avg(c.longitude) AS centre_lon, avg(c.latitude) AS centre_lat
FROM o LEFT JOIN c ON o.zone = c.zone AND o.polled_at = c.polled_at AND o.item_pos = c.item_pos
GROUP BY ALL
