-- The 20 catalog products with the highest completed revenue over the last 30 days
SELECT p.product_id, p.name AS product_name, p.category, p.brand,
       sum(t.quantity) AS total_quantity_sold,
       CAST(sum(t.total_amount) AS DECIMAL(38,2)) AS total_revenue,
       count(DISTINCT t.transaction_id) AS number_of_orders,
       count(DISTINCT t.customer_id) AS unique_customers,
       CAST(sum(t.total_amount) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(round(avg(CAST(p.rating AS DECIMAL(10,4))), 2) AS DOUBLE) AS avg_product_rating
FROM transactions t JOIN products p USING (product_id)
WHERE t.status = 'completed' AND t.transaction_date >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 30 DAYS
GROUP BY ALL
ORDER BY total_revenue DESC, product_id, product_name
LIMIT 20
