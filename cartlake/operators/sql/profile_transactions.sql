SELECT CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2))
         AS completed_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM clean_tx
