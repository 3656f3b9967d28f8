-- Zone-days far above the zone's previous fourteen days.
WITH o AS (SELECT DISTINCT zone, polled_at, item_pos, delay_seconds FROM points),
d AS (SELECT zone, (polled_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(sum(delay_seconds), 0) AS total_delay
      FROM o GROUP BY ALL),
cal AS (SELECT z.zone, g.day::DATE AS day FROM (SELECT DISTINCT zone FROM d) z,
          (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM d) g),
f AS (SELECT cal.zone, cal.day, d.total_delay, coalesce(d.total_delay, 0) AS t
      FROM cal LEFT JOIN d ON cal.zone = d.zone AND cal.day = d.day),
s AS (SELECT *, count(*) OVER w AS n, avg(t) OVER w AS m, stddev_samp(t) OVER w AS sd
      FROM f WINDOW w AS (PARTITION BY zone ORDER BY day RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT zone, day, total_delay, CASE WHEN n >= 7 THEN m END AS baseline_mean, CASE WHEN n >= 7 THEN sd END AS baseline_std,
  coalesce(CASE WHEN n >= 7 THEN sd END > 0 AND total_delay > m + 3 * sd, false) AS is_anomaly
FROM s WHERE total_delay IS NOT NULL
