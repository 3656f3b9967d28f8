-- Records per topic against the catalog.
WITH s AS (
  SELECT topic, count(*) AS n_records, min(timestamp) AS first_record, max(timestamp) AS last_record
  FROM (SELECT DISTINCT topic, "partition", "offset", timestamp FROM messages) GROUP BY topic
), c AS (SELECT topic, zone FROM zones WHERE topic IS NOT NULL)
SELECT coalesce(c.topic, s.topic) AS topic, c.zone, coalesce(s.n_records, 0) AS n_records, s.first_record,
  s.last_record,
  CASE WHEN c.zone IS NULL THEN 'unknown_topic' WHEN s.n_records IS NULL THEN 'no_records' ELSE 'ok' END AS status
FROM c FULL JOIN s ON c.topic = s.topic
UNION ALL
SELECT NULL, zone, 0, NULL, NULL, 'no_topic' FROM zones WHERE topic IS NULL
