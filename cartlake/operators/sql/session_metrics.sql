WITH c AS (SELECT DISTINCT * FROM clickstream)
SELECT session_id, min(customer_id) AS customer_id,
       min(timezone('UTC', "timestamp")) AS session_start,
       max(timezone('UTC', "timestamp")) AS session_end,
       CAST(date_sub('second', min("timestamp"), max("timestamp")) AS BIGINT) AS duration_seconds,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(DISTINCT CASE WHEN event_type = 'product_view'
                                THEN nullif(regexp_extract(page, '^/product/([^/?#]+)', 1), '') END)
            AS BIGINT) AS products_viewed,
       CAST(max(CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2
                WHEN 'add_to_cart' THEN 3 WHEN 'checkout_start' THEN 4 WHEN 'purchase' THEN 5
                ELSE 0 END) AS INTEGER) AS deepest_stage,
       bool_or(event_type = 'purchase') AS converted
FROM c GROUP BY session_id
