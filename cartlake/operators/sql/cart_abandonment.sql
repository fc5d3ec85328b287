WITH c AS (SELECT DISTINCT * FROM clickstream),
moves AS (
  SELECT session_id, page, event_type,
         sum(CASE event_type WHEN 'add_to_cart' THEN 1 ELSE -1 END) OVER (
           PARTITION BY session_id, page ORDER BY "timestamp", event_type ROWS UNBOUNDED PRECEDING) AS balance
  FROM c WHERE event_type IN ('add_to_cart', 'remove_from_cart')
), removed AS (
  SELECT session_id, sum(n) AS removed FROM (
    SELECT session_id, page, count(*) FILTER (event_type = 'remove_from_cart') - greatest(0, -min(balance)) AS n
    FROM moves GROUP BY ALL) GROUP BY 1
), carts AS (
  SELECT session_id, min(struct_pack(t := timezone('UTC', "timestamp"), d := device))
           FILTER (event_type = 'add_to_cart') AS first,
         count(*) FILTER (event_type = 'add_to_cart') AS carted, bool_or(event_type = 'purchase') AS bought
  FROM c GROUP BY 1
)
SELECT CAST(first.t AS DATE) AS date, first.d AS device, count(*) AS cart_sessions,
       count(*) FILTER (NOT bought) AS abandoned_sessions,
       (20000 * count(*) FILTER (NOT bought) + count(*)) // (2 * count(*)) / 100.0 AS abandonment_pct,
       CAST(sum(carted) AS BIGINT) AS carted_units, CAST(sum(removed) AS BIGINT) AS removed_units,
       CAST((20000 * sum(removed) + sum(carted)) // (2 * sum(carted)) AS BIGINT) / 100.0 AS removed_pct
FROM carts JOIN removed USING (session_id) WHERE carted > 0 GROUP BY 1, 2
