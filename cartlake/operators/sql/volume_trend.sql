SELECT CAST(transaction_date AS DATE) AS date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM clean_tx
WHERE transaction_date >= TIMESTAMP '2025-03-25 00:00:00'
GROUP BY 1
ORDER BY 1
