SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS sessions_with_pageview,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS sessions_with_product_view,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS sessions_with_add_to_cart,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS sessions_with_purchase
FROM clickstream
WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2025-02-01 00:00:00'
  AND timezone('UTC', "timestamp") < TIMESTAMP '2025-03-01 00:00:00'
GROUP BY 1
