-- Valid zone boxes: four decimal parts, in range, each minimum below its maximum.
WITH parts AS (
  SELECT zone, topic, bbox, string_split(bbox, ',') AS p FROM zones
), nums AS (
  SELECT zone, topic, bbox, len(p) AS n,
    CASE WHEN regexp_full_match(p[1], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(p[1])::DOUBLE END AS a,
    CASE WHEN regexp_full_match(p[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(p[2])::DOUBLE END AS b,
    CASE WHEN regexp_full_match(p[3], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(p[3])::DOUBLE END AS c,
    CASE WHEN regexp_full_match(p[4], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN trim(p[4])::DOUBLE END AS d
  FROM parts
)
SELECT zone, topic, bbox,
  coalesce(bbox IS NOT NULL AND n = 4 AND a BETWEEN -180 AND 180 AND c BETWEEN -180 AND 180
           AND b BETWEEN -90 AND 90 AND d BETWEEN -90 AND 90 AND a < c AND b < d, false) AS is_valid,
  a AS lon_min, b AS lat_min, c AS lon_max, d AS lat_max
FROM nums
