WITH daily AS (
  SELECT CAST(transaction_date AS DATE) AS date,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS revenue,
         count(*) AS total_orders,
         count(DISTINCT customer_id) AS unique_customers
  FROM clean_tx WHERE transaction_date IS NOT NULL GROUP BY 1
), long AS (
  SELECT 'revenue' AS metric, date, CAST(revenue * 100 AS HUGEINT) AS c FROM daily
  UNION ALL SELECT 'total_orders', date, CAST(total_orders * 100 AS HUGEINT) FROM daily
  UNION ALL SELECT 'unique_customers', date, CAST(unique_customers * 100 AS HUGEINT) FROM daily
), stats AS (
  SELECT metric, date, c,
         sum(c) OVER w AS s1, sum(c * c) OVER w AS s2, count(c) OVER w AS n
  FROM long
  WINDOW w AS (PARTITION BY metric ORDER BY date
               RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), moments AS (
  SELECT metric, date, CAST(c AS DOUBLE) / 100.0 AS value, n,
         CAST(s1 AS DOUBLE) / n / 100.0 AS mean,
         CAST(n * s2 - s1 * s1 AS DOUBLE) AS var_num
  FROM stats
)
SELECT metric, date, value,
       CASE WHEN n >= 1 THEN mean END AS baseline_mean,
       CASE WHEN n >= 2 THEN sqrt(var_num / (n * (n - 1))) / 100.0 END AS baseline_std,
       CASE WHEN n >= 2 AND var_num <> 0 THEN (value - mean) / (sqrt(var_num / (n * (n - 1))) / 100.0) END AS z,
       CASE WHEN n >= 2 AND var_num <> 0
            THEN abs((value - mean) / (sqrt(var_num / (n * (n - 1))) / 100.0)) > 3 END AS is_anomaly
FROM moments
