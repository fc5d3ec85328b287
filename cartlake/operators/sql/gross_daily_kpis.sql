SELECT CAST(transaction_date AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE status = 'returned') AS BIGINT) AS returns,
       (20000 * count(*) FILTER (WHERE status = 'returned') + count(*)) // (2 * count(*)) / 100.0
         AS return_rate_pct
FROM clean_tx
WHERE transaction_date >= TIMESTAMP '2025-03-02 00:00:00'
GROUP BY 1
