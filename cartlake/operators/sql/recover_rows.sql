WITH raw_values AS (
  SELECT transaction_id, customer_id, product_id, CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,6))) AS INTEGER) AS q,
         TRY_CAST(price AS DECIMAL(10,2)) AS p, TRY_CAST(total_amount AS DECIMAL(10,2)) AS total,
         TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date, lower(trim(status)) AS status
  FROM transactions
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    AND transaction_id IN (SELECT transaction_id FROM transactions EXCEPT SELECT transaction_id FROM clean_tx)
), guessed AS (
  SELECT * REPLACE (CAST(floor((200 * total + 100 * p) / (200 * p)) AS BIGINT) AS q), 'quantity' AS repaired
  FROM raw_values WHERE total > 0 AND p > 0 AND NOT coalesce(q > 0, false)
  UNION ALL
  SELECT * REPLACE (CAST(((200 * total + q)::BIGINT // (2 * q)) / 100.0 AS DECIMAL(10,2)) AS p), 'price'
  FROM raw_values WHERE total > 0 AND q > 0 AND NOT coalesce(p > 0, false)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date NULLS LAST, customer_id, product_id, q, p,
                               status NULLS LAST, total, repaired) AS rn
  FROM guessed WHERE q > 0 AND p > 0 AND abs(q * p - total) <= 0.01
)
SELECT transaction_id, customer_id, product_id, CAST(q AS INTEGER) AS quantity, p AS price, total AS total_amount,
       transaction_date, status, repaired
FROM best WHERE rn = 1
