WITH per AS (
  SELECT customer_id, sum(total_amount) AS value, count(DISTINCT transaction_id) AS orders,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS order_value
  FROM clean_tx WHERE status = 'completed' GROUP BY customer_id
)
SELECT CASE WHEN value >= 1000 THEN 'High' WHEN value >= 500 THEN 'Medium' ELSE 'Low' END AS tier,
       CAST(count(*) AS BIGINT) AS customer_count,
       (2 * CAST(sum(value) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) / 100.0 AS avg_ltv,
       (2 * 100 * sum(orders) + count(*)) // (2 * count(*)) / 100.0 AS avg_orders,
       round(avg(order_value), 2) AS avg_order_value
FROM per GROUP BY 1
