-- Gaps of more than a day between consecutive polls of a zone.
WITH p AS (
  SELECT zone, polled_at, lead(polled_at) OVER (PARTITION BY zone ORDER BY polled_at) AS gap_end
  FROM (SELECT DISTINCT zone, polled_at FROM responses)
)
SELECT zone, polled_at AS gap_start, gap_end,
  floor((epoch_us(gap_end) - epoch_us(polled_at)) / 60000000)::BIGINT AS gap_minutes
FROM p WHERE gap_end IS NOT NULL AND gap_end - polled_at > INTERVAL 24 HOUR
