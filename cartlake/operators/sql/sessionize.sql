WITH c AS (SELECT DISTINCT session_id, customer_id, timezone('UTC', "timestamp") AS ts, event_type, page, device, browser, ip_address, user_agent FROM clickstream),
k AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM c WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
), s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY ts, is_start DESC ROWS UNBOUNDED PRECEDING) AS sn FROM k
)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end,
       CAST(count(*) AS BIGINT) AS event_count, CAST(count(DISTINCT session_id) AS BIGINT) AS source_sessions
FROM s GROUP BY customer_id, sn
UNION ALL
SELECT NULL, min(ts), max(ts), CAST(count(*) AS BIGINT), CAST(1 AS BIGINT)
FROM c WHERE customer_id IS NULL GROUP BY session_id
