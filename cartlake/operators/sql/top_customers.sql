SELECT customer_id, CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS lifetime_value,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM clean_tx
WHERE status = 'completed'
GROUP BY customer_id
ORDER BY lifetime_value DESC, customer_id
LIMIT 100
