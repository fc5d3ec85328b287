SELECT s.customer_segment, s.purchase_frequency_segment,
       CAST(count(*) AS BIGINT) AS customer_count,
       (2 * CAST(sum(m.lifetime_value) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) / 100.0 AS avg_ltv,
       (2 * 10 * sum(m.total_orders) + count(*)) // (2 * count(*)) / 10.0 AS avg_orders,
       round(avg(m.avg_order_value), 2) AS avg_order_value,
       CAST((2 * sum(m.customer_tenure_days) + count(m.customer_tenure_days))
            // (2 * count(m.customer_tenure_days)) AS DOUBLE) AS avg_tenure_days,
       (2 * CAST(round(sum(s.return_rate_pct) * 100) AS HUGEINT) + count(*)) // (2 * count(*)) / 100.0
         AS avg_return_rate_pct,
       CAST(sum(m.lifetime_value) AS DECIMAL(38,2)) AS total_segment_revenue
FROM customer_segments s JOIN customer_metrics m USING (customer_id)
GROUP BY 1, 2
