-- Pairs of valid zone boxes that overlap with positive area.
WITH b AS (SELECT * FROM ({zone_boxes}) WHERE is_valid),
o AS (
  SELECT x.zone AS zone_a, y.zone AS zone_b,
    least(x.lon_max, y.lon_max) - greatest(x.lon_min, y.lon_min) AS overlap_lon,
    least(x.lat_max, y.lat_max) - greatest(x.lat_min, y.lat_min) AS overlap_lat
  FROM b x JOIN b y ON x.zone < y.zone
)
SELECT zone_a, zone_b, overlap_lon, overlap_lat, overlap_lon * overlap_lat AS overlap_area
FROM o WHERE overlap_lon > 0 AND overlap_lat > 0
