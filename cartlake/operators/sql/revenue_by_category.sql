WITH cats AS (
  SELECT p.category, sum(t.total_amount) AS revenue, count(DISTINCT t.transaction_id) AS orders,
         sum(t.quantity) AS units
  FROM clean_tx t JOIN conformed_products p ON t.product_id = p.product_id
  WHERE t.status = 'completed'
  GROUP BY p.category
)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(units AS BIGINT) AS units,
       (20000 * CAST(revenue * 100 AS HUGEINT) + CAST(sum(revenue) OVER () * 100 AS HUGEINT))
         // (2 * CAST(sum(revenue) OVER () * 100 AS HUGEINT)) / 100.0 AS revenue_share_pct
FROM cats
