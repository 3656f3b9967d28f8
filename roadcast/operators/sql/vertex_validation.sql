-- Vertices that are missing, impossible, or outside their zone's box grown by 0.1 degree.
WITH b AS (SELECT * FROM ({zone_boxes}) WHERE is_valid),
v AS (SELECT DISTINCT zone, polled_at, item_pos, point_index, longitude, latitude FROM points),
r AS (
  SELECT v.*, CASE
    WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
    WHEN longitude NOT BETWEEN -180 AND 180 OR latitude NOT BETWEEN -90 AND 90 THEN 'out_of_range'
    WHEN b.zone IS NOT NULL AND NOT (longitude BETWEEN b.lon_min - 0.1 AND b.lon_max + 0.1
                                     AND latitude BETWEEN b.lat_min - 0.1 AND b.lat_max + 0.1) THEN 'outside_zone'
  END AS reason
  FROM v LEFT JOIN b ON v.zone = b.zone
)
SELECT zone, polled_at, item_pos, point_index, longitude, latitude, reason FROM r WHERE reason IS NOT NULL
