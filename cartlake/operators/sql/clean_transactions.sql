-- Cleaned transactions (one row per transaction_id) from the raw text table.
typed AS (
  SELECT transaction_id, customer_id, product_id,
         CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,6))) AS INTEGER) AS quantity,
         TRY_CAST(price AS DECIMAL(10,2)) AS price,
         TRY_CAST(total_amount AS DECIMAL(10,2)) AS total_raw,
         TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
         lower(trim(status)) AS status
  FROM transactions
),
repaired AS (
  SELECT * EXCLUDE (total_raw),
         CAST(CASE WHEN total_raw IS NULL OR abs(total_raw - quantity * price) > 0.01
                   THEN quantity * price ELSE total_raw END AS DECIMAL(21,2)) AS total_amount
  FROM typed
),
valid AS (
  SELECT * FROM repaired
  WHERE quantity > 0 AND price > 0 AND total_amount > 0
    AND transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY transaction_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                    product_id ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST,
                    status ASC NULLS LAST, total_amount ASC NULLS LAST) AS rn
  FROM valid
),
clean_tx AS (
  SELECT transaction_id, customer_id, product_id, quantity, price, total_amount,
         transaction_date, status,
         CASE WHEN total_amount >= 100 THEN 'high' WHEN total_amount >= 50 THEN 'medium'
              ELSE 'low' END AS revenue_category,
         CAST(hour(transaction_date) AS INTEGER) AS transaction_hour,
         CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
         coalesce(dayofweek(transaction_date) IN (0, 6), false) AS is_weekend,
         CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(month(transaction_date) AS INTEGER) AS month,
         CAST(day(transaction_date) AS INTEGER) AS day
  FROM ranked WHERE rn = 1
)
