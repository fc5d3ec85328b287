SELECT transaction_id, customer_id, product_id, CAST(quantity AS VARCHAR) AS quantity,
       CAST(price AS VARCHAR) AS price, CAST(total_amount AS VARCHAR) AS total_amount,
       strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date, status
FROM clean_tx
