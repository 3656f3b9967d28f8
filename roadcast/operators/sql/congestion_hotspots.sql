-- Each zone's ten cells with the most delay, each observation counted once per cell.
WITH oc AS (
  SELECT zone, polled_at, item_pos, floor(longitude / 0.01)::BIGINT AS cell_x, floor(latitude / 0.01)::BIGINT AS cell_y,
    min(delay_seconds) AS delay_seconds
  FROM points WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY ALL
), c AS (
  SELECT zone, cell_x, cell_y, count(*) AS n_observations, coalesce(sum(delay_seconds), 0) AS total_delay
  FROM oc GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY total_delay DESC, cell_x, cell_y)::INT AS rank FROM c
)
SELECT zone, cell_x, cell_y, n_observations, total_delay, rank FROM r WHERE rank <= 10
