WITH c AS (SELECT DISTINCT * FROM clickstream), traffic AS (
  SELECT regexp_extract(page, '^/product/(.*)$', 1) AS product_id,
         count(*) FILTER (WHERE event_type = 'product_view') AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
  FROM c
  WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2025-03-02 00:00:00'
    AND event_type IN ('product_view', 'add_to_cart') AND starts_with(page, '/product/')
  GROUP BY 1
), sales AS (
  SELECT product_id, sum(quantity) AS units, sum(total_amount) AS revenue,
         count(DISTINCT customer_id) AS buyers
  FROM clean_tx
  WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2025-03-02 00:00:00'
  GROUP BY 1
), rated AS (
  SELECT product_id, count(*) AS reviews, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
  FROM (SELECT DISTINCT * FROM reviews) WHERE review_date >= DATE '2025-03-02' GROUP BY 1
)
SELECT p.product_id, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(carts, 0) AS BIGINT) AS carts, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(reviews, 0) AS BIGINT) AS reviews,
       avg_rating,
       CASE WHEN coalesce(views, 0) > 0
            THEN (20000 * coalesce(buyers, 0) + views) // (2 * views) / 100.0 END AS view_to_buyer_pct
FROM conformed_products p
LEFT JOIN traffic USING (product_id) LEFT JOIN sales USING (product_id)
LEFT JOIN rated USING (product_id)
