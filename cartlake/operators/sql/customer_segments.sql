SELECT customer_id, lifetime_value, total_orders, returned_orders,
       CASE WHEN lifetime_value >= 1000 THEN 'VIP' WHEN lifetime_value >= 500 THEN 'High Value'
            WHEN lifetime_value >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
       CASE WHEN total_orders >= 10 THEN 'Frequent' WHEN total_orders >= 5 THEN 'Regular'
            WHEN total_orders >= 2 THEN 'Occasional' ELSE 'One-time' END AS purchase_frequency_segment,
       (20000 * returned_orders + total_orders) // (2 * total_orders) / 100.0 AS return_rate_pct
FROM customer_metrics
