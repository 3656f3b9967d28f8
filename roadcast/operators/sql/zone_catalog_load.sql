-- The zone catalog with parsed boxes, validity, table name and checkpoint path.
WITH b AS ({zone_boxes})
SELECT zone, topic,
  CASE WHEN is_valid THEN lon_min END AS lon_min, CASE WHEN is_valid THEN lat_min END AS lat_min,
  CASE WHEN is_valid THEN lon_max END AS lon_max, CASE WHEN is_valid THEN lat_max END AS lat_max,
  is_valid, zone || '_trafic_table' AS table_name,
  '/tmp/checkpoints_kafka_bigquery/' || zone || '_trafic_table' AS checkpoint
FROM b
