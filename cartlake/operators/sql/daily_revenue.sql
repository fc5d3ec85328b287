SELECT CAST(transaction_date AS DATE) AS date, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM clean_tx
WHERE status = 'completed' AND year = 2025 AND month = 2
GROUP BY 1
