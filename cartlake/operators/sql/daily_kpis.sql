SELECT CAST(transaction_date AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_orders,
       CAST(count(*) FILTER (WHERE status = 'returned') AS BIGINT) AS returned_orders,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS BIGINT) AS refunded_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE status = 'completed') AS BIGINT) AS paying_customers,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DOUBLE)
         / count(total_amount) FILTER (WHERE status = 'completed') AS avg_order_value,
       CAST(coalesce(sum(quantity) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products_sold,
       (20000 * count(*) FILTER (WHERE status = 'returned') + count(*)) // (2 * count(*)) / 100.0
         AS return_rate_pct,
       CAST(count(*) FILTER (WHERE is_weekend) AS BIGINT) AS weekend_orders,
       CAST(count(*) FILTER (WHERE transaction_hour BETWEEN 9 AND 17) AS BIGINT) AS business_hours_orders,
       CAST(count(*) FILTER (WHERE revenue_category = 'high') AS BIGINT) AS high_value_orders,
       CAST(count(*) FILTER (WHERE revenue_category = 'medium') AS BIGINT) AS medium_value_orders,
       CAST(count(*) FILTER (WHERE revenue_category = 'low') AS BIGINT) AS low_value_orders
FROM clean_tx
WHERE transaction_date >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
