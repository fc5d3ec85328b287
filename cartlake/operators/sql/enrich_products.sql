WITH units AS (
  SELECT product_id, sum(quantity) AS units_sold_30d FROM clean_tx
  WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2025-03-02 00:00:00'
  GROUP BY product_id
), base AS (
  SELECT p.product_id, p.category, p.price, p.stock,
         CAST(p.price * p.stock AS DECIMAL(21,2)) AS stock_value,
         CAST(sum(p.price) OVER (PARTITION BY p.category) AS DOUBLE)
           / count(p.price) OVER (PARTITION BY p.category) AS category_avg_price,
         CAST(coalesce(u.units_sold_30d, 0) AS BIGINT) AS units_sold_30d
  FROM conformed_products p LEFT JOIN units u USING (product_id)
)
SELECT product_id, category, price, stock, stock_value, category_avg_price,
       CASE WHEN category_avg_price <> 0 THEN CAST(price AS DOUBLE) / category_avg_price END AS price_index,
       units_sold_30d,
       CASE WHEN units_sold_30d <> 0 THEN stock / (units_sold_30d / 30.0) END AS days_of_cover
FROM base
