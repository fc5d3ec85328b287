SELECT p.name AS product_name, p.category,
       CAST(sum(t.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(t.total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(count(DISTINCT t.transaction_id) AS BIGINT) AS number_of_orders,
       CAST(count(DISTINCT t.customer_id) AS BIGINT) AS unique_customers
FROM clean_tx t JOIN products p ON t.product_id = p.product_id
WHERE t.status = 'completed' AND t.transaction_date >= TIMESTAMP '2025-03-02 00:00:00'
GROUP BY p.name, p.category
ORDER BY total_revenue DESC, product_name ASC NULLS LAST, p.category ASC NULLS LAST
LIMIT 20
