SELECT category, false AS is_total, CAST(count(*) AS BIGINT) AS product_count,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price, CAST(sum(stock) AS BIGINT) AS total_stock
FROM conformed_products GROUP BY category
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT), CAST(sum(price) AS DOUBLE) / count(price),
       CAST(sum(stock) AS BIGINT)
FROM conformed_products
