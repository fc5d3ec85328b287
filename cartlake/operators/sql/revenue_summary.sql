SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_transaction_value,
       min(total_amount) AS min_transaction, max(total_amount) AS max_transaction
FROM clean_tx
