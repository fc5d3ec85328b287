WITH u AS (
  SELECT count(*) FILTER (WHERE quantity IS NOT NULL AND TRY_CAST(quantity AS DECIMAL(38,6)) IS NULL) AS q,
         count(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10,2)) IS NULL) AS p,
         count(*) FILTER (WHERE total_amount IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(10,2)) IS NULL) AS t,
         count(*) FILTER (WHERE transaction_date IS NOT NULL
                          AND TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS d
  FROM transactions
)
SELECT "column", declared_type, actual_type, state, CAST(uncastable AS BIGINT) AS uncastable FROM (
  SELECT 'transaction_id' AS "column", 'string' AS declared_type, 'string' AS actual_type, 'ok' AS state, 0 AS uncastable
  UNION ALL SELECT 'customer_id', 'string', 'string', 'ok', 0
  UNION ALL SELECT 'product_id', 'string', 'string', 'ok', 0
  UNION ALL SELECT 'quantity', 'int', 'string', 'ok', q FROM u
  UNION ALL SELECT 'price', 'decimal(10,2)', 'string', 'ok', p FROM u
  UNION ALL SELECT 'total_amount', 'decimal(10,2)', 'string', 'ok', t FROM u
  UNION ALL SELECT 'transaction_date', 'timestamp', 'string', 'ok', d FROM u
  UNION ALL SELECT 'status', 'string', 'string', 'ok', 0
  UNION ALL SELECT 'source_file', NULL, 'string', 'added', 0)
