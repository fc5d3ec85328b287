SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS sessions_with_pageview,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS sessions_with_product_view,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS sessions_with_add_to_cart,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout_start') AS BIGINT) AS sessions_with_checkout,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS sessions_with_purchase,
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS total_page_views,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS total_product_views,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS total_add_to_carts,
       CAST(count(*) FILTER (WHERE event_type = 'checkout_start') AS BIGINT) AS total_checkouts,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_purchases
FROM clickstream
WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2025-03-25 00:00:00'
GROUP BY 1
