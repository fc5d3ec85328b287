-- Lifetime value of customers by value and purchase frequency
WITH customers AS (
  SELECT customer_id, count(*) AS orders,
         datediff(DAY, min(transaction_date), max(transaction_date)) AS tenure_days,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS value,
         try_divide(CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DOUBLE), count_if(status = 'completed')) AS mean_order,
         (20000 * count_if(status = 'returned') + count(*)) DIV (2 * count(*)) AS returned_bp
  FROM transactions GROUP BY 1
)
SELECT CASE WHEN value >= 1000 THEN 'VIP' WHEN value >= 500 THEN 'High Value'
            WHEN value >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS customer_segment,
       CASE WHEN orders >= 10 THEN 'Frequent' WHEN orders >= 5 THEN 'Regular'
            WHEN orders >= 2 THEN 'Occasional' ELSE 'One-time' END AS purchase_frequency_segment,
       count(*) AS customer_count,
       (CAST(sum(value) * 200 AS BIGINT) + count(*)) DIV (2 * count(*)) / 100.0D AS avg_ltv,
       (20 * sum(orders) + count(*)) DIV (2 * count(*)) / 10.0D AS avg_orders,
       round(avg(mean_order), 2) AS avg_order_value,
       CAST((2 * sum(tenure_days) + count(tenure_days)) DIV nullif(2 * count(tenure_days), 0) AS DOUBLE) AS avg_tenure_days,
       (2 * sum(returned_bp) + count(*)) DIV (2 * count(*)) / 100.0D AS avg_return_rate_pct,
       CAST(sum(value) AS DECIMAL(38,2)) AS total_segment_revenue
FROM customers GROUP BY 1, 2
