WITH pairs AS (
  SELECT 'event_type' AS dimension, event_type AS value FROM clickstream
  UNION ALL
  SELECT 'device', device FROM clickstream
), counts AS (
  SELECT dimension, value, count(*) AS events FROM pairs GROUP BY 1, 2
)
SELECT dimension, value, CAST(events AS BIGINT) AS events,
       (20000 * events + sum(events) OVER (PARTITION BY dimension))
         // (2 * sum(events) OVER (PARTITION BY dimension)) / 100.0 AS pct
FROM counts
