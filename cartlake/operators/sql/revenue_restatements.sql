WITH landed AS (
  SELECT t.transaction_id, t.status, t.total_amount, t.transaction_date, t.customer_id, t.product_id, t.quantity, t.price,
         TRY_CAST(regexp_extract(t.source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS landing
  FROM (SELECT transaction_id, customer_id, product_id, source_file,
               CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,6))) AS INTEGER) AS quantity, TRY_CAST(price AS DECIMAL(10,2)) AS price,
               lower(trim(status)) AS status, TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
               CASE WHEN abs(TRY_CAST(total_amount AS DECIMAL(10,2))
                             - CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,6))) AS INTEGER) * TRY_CAST(price AS DECIMAL(10,2))) <= 0.01
                    THEN TRY_CAST(total_amount AS DECIMAL(10,2))
                    ELSE CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,6))) AS INTEGER) * TRY_CAST(price AS DECIMAL(10,2)) END AS total_amount
        FROM transactions) t
  WHERE t.quantity > 0 AND t.price > 0 AND t.total_amount > 0 AND t.transaction_id IS NOT NULL
    AND t.customer_id IS NOT NULL AND t.product_id IS NOT NULL
), days AS (
  SELECT DISTINCT CAST(transaction_date AS DATE) AS d FROM landed WHERE transaction_date IS NOT NULL
), versions AS (
  SELECT d, l.*, row_number() OVER (PARTITION BY d, transaction_id ORDER BY transaction_date NULLS LAST, customer_id, product_id,
                                    quantity, price, status NULLS LAST, total_amount) AS rn
  FROM days JOIN landed l ON l.landing <= d
), first_seen AS (
  SELECT d AS date, sum(total_amount) AS total FROM versions
  WHERE rn = 1 AND status = 'completed' AND CAST(transaction_date AS DATE) = d GROUP BY 1
), latest AS (
  SELECT CAST(transaction_date AS DATE) AS date, sum(total_amount) AS total FROM clean_tx
  WHERE status = 'completed' AND transaction_date IS NOT NULL GROUP BY 1
)
SELECT date, coalesce(f.total, 0) AS first_revenue, coalesce(l.total, 0) AS revenue, coalesce(l.total, 0) - coalesce(f.total, 0) AS change,
       CASE WHEN f.total > 0 THEN CAST(round(100 * CAST(coalesce(l.total, 0) - f.total AS DOUBLE) / CAST(f.total AS DOUBLE), 2) AS DOUBLE) END AS change_pct
FROM first_seen f FULL JOIN latest l USING (date)
