WITH w AS (
  SELECT product_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week, count(*) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price * quantity * 100) AS BIGINT) AS cents
  FROM clean_tx WHERE status = 'completed' AND transaction_date IS NOT NULL GROUP BY 1, 2
), m AS (SELECT *, CAST((2 * cents + units) // (2 * units) AS DECIMAL(18,2)) * 0.01 AS mean_price FROM w)
SELECT a.product_id, a.week, a.orders, a.units, CAST(a.mean_price AS DECIMAL(18,2)) AS mean_price,
       CAST(a.mean_price - b.mean_price AS DECIMAL(18,2)) AS price_change, a.units - b.units AS units_change
FROM m a LEFT JOIN m b ON b.product_id = a.product_id
  AND b.week = (SELECT max(week) FROM m c WHERE c.product_id = a.product_id AND c.week < a.week)
