SELECT customer_id,
       min(transaction_date) AS first_purchase_date,
       max(transaction_date) AS last_purchase_date,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(date_sub('day', min(transaction_date), max(transaction_date)) AS BIGINT) AS customer_tenure_days,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_orders,
       CAST(count(*) FILTER (WHERE status = 'returned') AS BIGINT) AS returned_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) AS lifetime_value,
       CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DOUBLE)
         / count(total_amount) FILTER (WHERE status = 'completed') AS avg_order_value,
       CAST(coalesce(sum(quantity) FILTER (WHERE status = 'completed'), 0) AS BIGINT) AS total_items_purchased
FROM clean_tx
GROUP BY customer_id
