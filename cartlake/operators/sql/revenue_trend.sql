WITH cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2025-03-02', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) AS g(d)
), daily AS (
  SELECT CAST(transaction_date AS DATE) AS date, sum(total_amount) AS revenue
  FROM clean_tx
  WHERE status = 'completed' AND transaction_date >= TIMESTAMP '2025-03-02 00:00:00'
    AND transaction_date < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY 1
), s AS (
  SELECT cal.date, CAST(coalesce(daily.revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM cal LEFT JOIN daily USING (date)
)
SELECT date, revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY date) AS DECIMAL(38,2)) AS change,
       CAST(sum(revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS DOUBLE)
         / count(revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS moving_avg_7,
       CAST(sum(revenue) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_total
FROM s
