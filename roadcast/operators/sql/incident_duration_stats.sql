-- Duration in hours of incidents by category, from each incident's latest observation.
WITH o AS (SELECT DISTINCT zone, incident_id, polled_at, item_pos, start_time, end_time, icon_category FROM points
           WHERE incident_id IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY zone, incident_id ORDER BY polled_at DESC, item_pos DESC) AS rn FROM o),
k AS (SELECT icon_category, (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 AS h FROM l
      WHERE rn = 1 AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time),
r AS (SELECT *, row_number() OVER (PARTITION BY icon_category ORDER BY h) AS pos,
        count(*) OVER (PARTITION BY icon_category) AS n FROM k)
SELECT icon_category, count(*) AS n_incidents, avg(h) AS mean_h, min(h) FILTER (WHERE pos = ceil(n / 2)) AS median_h,
  max(h) AS max_h
FROM r GROUP BY icon_category
