WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
         CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_views,
         CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_carts,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
  FROM clickstream WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2025-03-25 00:00:00'
)
SELECT *, CASE WHEN page_views > 0 THEN (20000 * purchases + page_views) // (2 * page_views) / 100.0 END
         AS conversion_rate_pct
FROM c
