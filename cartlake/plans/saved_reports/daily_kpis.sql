-- Orders, customers and revenue per day over the last 90 days
SELECT to_date(transaction_date) AS date,
       count(*) AS total_orders,
       count_if(status = 'completed') AS completed_orders,
       count_if(status = 'returned') AS returned_orders,
       count_if(status = 'refunded') AS refunded_orders,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT CASE WHEN status = 'completed' THEN customer_id END) AS paying_customers,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS revenue,
       try_divide(CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DOUBLE), count_if(status = 'completed')) AS avg_order_value,
       coalesce(sum(quantity) FILTER (WHERE status = 'completed'), 0) AS units_sold,
       count(DISTINCT product_id) AS unique_products_sold,
       (20000 * count_if(status = 'returned') + count(*)) DIV (2 * count(*)) / 100.0D AS return_rate_pct,
       count_if(is_weekend) AS weekend_orders,
       count_if(transaction_hour BETWEEN 9 AND 17) AS business_hours_orders,
       count_if(revenue_category = 'high') AS high_value_orders,
       count_if(revenue_category = 'medium') AS medium_value_orders,
       count_if(revenue_category = 'low') AS low_value_orders
FROM transactions
WHERE transaction_date >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 90 DAYS
GROUP BY 1
