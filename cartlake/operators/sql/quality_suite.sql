WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE transaction_id IS NULL) AS n_transaction_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS n_customer_id,
         count(*) FILTER (WHERE product_id IS NULL) AS n_product_id,
         count(*) FILTER (WHERE total_amount IS NULL) AS n_total_amount,
         (epoch(TIMESTAMP '2025-04-01 00:00:00') - epoch(max(transaction_date))) / 3600.0 AS age
  FROM clean_tx
), p AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE product_id IS NULL) AS n_product_id,
         count(*) FILTER (WHERE name IS NULL) AS n_name,
         count(*) FILTER (WHERE category IS NULL) AS n_category,
         count(*) FILTER (WHERE price IS NULL) AS n_price
  FROM conformed_products
), tu AS (
  SELECT count(*) FILTER (WHERE c > 1) AS d FROM (SELECT transaction_id, count(*) AS c FROM clean_tx GROUP BY 1)
), pu AS (
  SELECT count(*) FILTER (WHERE c > 1) AS d FROM (SELECT product_id, count(*) AS c FROM conformed_products GROUP BY 1)
), checks AS (
  SELECT 'transactions' AS table_name, 'row_count' AS "check", NULL AS "column", CAST(n AS DOUBLE) AS observed, 100.0 AS threshold, n >= 100 AS passed FROM t
  UNION ALL SELECT 'transactions', 'null_pct', 'transaction_id', CASE WHEN n > 0 THEN n_transaction_id / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_transaction_id / n ELSE 0 END <= 0.01 FROM t
  UNION ALL SELECT 'transactions', 'null_pct', 'customer_id', CASE WHEN n > 0 THEN n_customer_id / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_customer_id / n ELSE 0 END <= 0.01 FROM t
  UNION ALL SELECT 'transactions', 'null_pct', 'product_id', CASE WHEN n > 0 THEN n_product_id / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_product_id / n ELSE 0 END <= 0.01 FROM t
  UNION ALL SELECT 'transactions', 'null_pct', 'total_amount', CASE WHEN n > 0 THEN n_total_amount / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_total_amount / n ELSE 0 END <= 0.01 FROM t
  UNION ALL SELECT 'transactions', 'freshness', 'transaction_date', age, 48.0, coalesce(age <= 48, false) FROM t
  UNION ALL SELECT 'transactions', 'unique', 'transaction_id', CAST(d AS DOUBLE), 0.0, d = 0 FROM tu
  UNION ALL SELECT 'products', 'row_count', NULL, CAST(n AS DOUBLE), 10.0, n >= 10 FROM p
  UNION ALL SELECT 'products', 'null_pct', 'product_id', CASE WHEN n > 0 THEN n_product_id / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_product_id / n ELSE 0 END <= 0.01 FROM p
  UNION ALL SELECT 'products', 'null_pct', 'name', CASE WHEN n > 0 THEN n_name / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_name / n ELSE 0 END <= 0.01 FROM p
  UNION ALL SELECT 'products', 'null_pct', 'category', CASE WHEN n > 0 THEN n_category / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_category / n ELSE 0 END <= 0.01 FROM p
  UNION ALL SELECT 'products', 'null_pct', 'price', CASE WHEN n > 0 THEN n_price / n ELSE 0 END, 0.01, CASE WHEN n > 0 THEN n_price / n ELSE 0 END <= 0.01 FROM p
  UNION ALL SELECT 'products', 'unique', 'product_id', CAST(d AS DOUBLE), 0.0, d = 0 FROM pu
)
SELECT table_name, "check", CAST("column" AS VARCHAR) AS "column", CAST(observed AS DOUBLE) AS observed,
       CAST(threshold AS DOUBLE) AS threshold, passed
FROM checks
