-- Great-circle length of complete lines against their stated length.
WITH v AS (
  SELECT DISTINCT zone, polled_at, item_pos, point_index, longitude, latitude, length_meters FROM points
), ok AS (
  SELECT zone, polled_at, item_pos FROM v GROUP BY ALL
  HAVING count(*) >= 2 AND count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) = 0
), legs AS (
  SELECT v.*, lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
  FROM v SEMI JOIN ok ON v.zone = ok.zone AND v.polled_at = ok.polled_at AND v.item_pos = ok.item_pos
  WINDOW w AS (PARTITION BY v.zone, v.polled_at, v.item_pos ORDER BY point_index)
), d AS (
  SELECT zone, polled_at, item_pos, min(length_meters) AS stated_m,
    sum(CASE WHEN plon IS NOT NULL THEN 2 * 6371008.8 * asin(least(1.0, sqrt(
      pow(sin((radians(latitude) - radians(plat)) / 2), 2)
      + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)))) END)
      AS line_m
  FROM legs GROUP BY ALL
)
SELECT zone, polled_at, item_pos, line_m, stated_m,
  CASE WHEN stated_m IS NOT NULL AND stated_m <> 0 THEN line_m / stated_m END AS ratio,
  CASE WHEN stated_m IS NOT NULL AND stated_m <> 0 THEN line_m / stated_m < 0.5 OR line_m / stated_m > 2 END AS suspect
FROM d
