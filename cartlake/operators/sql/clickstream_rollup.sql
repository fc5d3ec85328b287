WITH c AS (SELECT DISTINCT * FROM clickstream),
per AS (
  SELECT date_trunc('day', timezone('UTC', "timestamp")) AS period_start, device, session_id,
         count(*) AS events, bool_or(event_type = 'purchase') AS bought
  FROM c GROUP BY 1, 2, 3
)
SELECT period_start, device, CAST(sum(events) AS BIGINT) AS events,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS converting_sessions,
       (20000 * count(*) FILTER (WHERE bought) + count(*)) // (2 * count(*)) / 100.0 AS conversion_rate_pct
FROM per GROUP BY 1, 2
