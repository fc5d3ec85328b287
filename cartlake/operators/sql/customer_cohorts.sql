WITH p AS (
  SELECT customer_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week, total_amount
  FROM clean_tx WHERE status = 'completed' AND transaction_date < TIMESTAMP '2025-04-01 00:00:00'
), f AS (SELECT customer_id, min(week) AS cohort_week FROM p GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS n FROM f GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_since, s.n AS cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       (20000 * count(DISTINCT customer_id) + any_value(s.n)) // (2 * any_value(s.n)) / 100.0 AS retention_pct,
       sum(total_amount) AS revenue
FROM p JOIN f USING (customer_id) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
