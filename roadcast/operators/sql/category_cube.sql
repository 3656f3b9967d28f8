-- Counts and delay totals for every roll-up of zone, category and magnitude.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, icon_category, magnitude_of_delay, delay_seconds FROM points)
SELECT zone, icon_category, magnitude_of_delay,
  grouping(zone, icon_category, magnitude_of_delay)::INT AS grouping_id, count(*) AS n_observations,
  coalesce(sum(delay_seconds), 0) AS total_delay
FROM o GROUP BY CUBE (zone, icon_category, magnitude_of_delay)
