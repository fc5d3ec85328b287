WITH r AS (
  SELECT CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, transaction_id,
         (customer_id IS NULL OR product_id IS NULL OR total_amount IS NULL) AS any_null
  FROM transactions
), per AS (
  SELECT date, transaction_id, count(*) AS n, count(*) FILTER (WHERE any_null) AS nulls
  FROM r WHERE date IS NOT NULL GROUP BY 1, 2
), daily AS (
  SELECT date, sum(n) AS rows, sum(nulls) AS nulls, count(*) FILTER (WHERE n > 1) AS duplicate_ids
  FROM per GROUP BY 1
)
SELECT date, CAST(rows AS BIGINT) AS rows,
       CAST((20000 * nulls + rows) // (2 * rows) AS DOUBLE) / 100.0 AS null_pct,
       CAST(duplicate_ids AS BIGINT) AS duplicate_ids,
       CAST(rows - lag(rows) OVER (ORDER BY date) AS BIGINT) AS rows_change
FROM daily
