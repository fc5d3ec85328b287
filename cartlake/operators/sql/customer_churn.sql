WITH c AS (
  SELECT customer_id, count(*) AS orders, max(transaction_date) AS last_purchase,
         date_diff('second', min(transaction_date), max(transaction_date)) AS active,
         date_diff('second', max(transaction_date), TIMESTAMP '2025-04-01 00:00:00') AS silent,
         coalesce(sum(total_amount) FILTER (WHERE transaction_date >= TIMESTAMP '2024-04-01 00:00:00'), 0) AS revenue
  FROM clean_tx WHERE status = 'completed' AND transaction_date < TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1
)
SELECT customer_id, orders, last_purchase, active // ((orders - 1) * 3600) AS usual_gap_hours, silent // 86400 AS days_silent,
       silent * (orders - 1) // active AS missed_orders, CAST(revenue AS DECIMAL(38,2)) AS revenue_at_stake
FROM c WHERE orders >= 3 AND active > 0 AND silent * (orders - 1) > 3 * active
