SELECT t.product_id, p.name AS product_name, p.category, p.brand,
       CAST(sum(t.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(t.total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT t.transaction_id) AS BIGINT) AS number_of_orders,
       CAST(count(DISTINCT t.customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(t.total_amount) AS DOUBLE) / count(t.total_amount) AS avg_order_value,
       CAST(round(CAST(avg(CAST(p.rating AS DECIMAL(10,4))) AS DECIMAL(20,6)), 2) AS DOUBLE) AS avg_product_rating
FROM clean_tx t JOIN products p ON t.product_id = p.product_id
WHERE t.status = 'completed' AND t.transaction_date >= TIMESTAMP '2025-03-02 00:00:00'
GROUP BY t.product_id, p.name, p.category, p.brand
ORDER BY total_revenue DESC, t.product_id, p.name
LIMIT 20
