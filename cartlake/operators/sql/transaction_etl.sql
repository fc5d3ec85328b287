SELECT transaction_id, customer_id, product_id, quantity, price, total_amount, transaction_date,
       status, TIMESTAMP '2025-04-01 00:00:00' AS processing_timestamp,
       DATE '2025-04-01' AS processing_date, revenue_category, transaction_hour, day_of_week,
       is_weekend, year, month, day
FROM clean_tx
