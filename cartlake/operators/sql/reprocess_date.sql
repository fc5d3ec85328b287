SELECT transaction_id, customer_id, product_id, quantity, price, total_amount, transaction_date,
       status, revenue_category
FROM clean_tx
WHERE CAST(transaction_date AS DATE) = DATE '2025-02-15'
