-- Nearest-rank median and 90th percentile of delay per zone and category.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, icon_category, delay_seconds FROM points
           WHERE delay_seconds IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY zone, icon_category ORDER BY delay_seconds) AS pos,
        count(*) OVER (PARTITION BY zone, icon_category) AS n FROM o)
SELECT zone, icon_category, any_value(n) AS n_observations,
  min(delay_seconds) FILTER (WHERE pos = greatest(1, ceil(n * 50 / 100))) AS p50,
  min(delay_seconds) FILTER (WHERE pos = greatest(1, ceil(n * 90 / 100))) AS p90
FROM r GROUP BY zone, icon_category
