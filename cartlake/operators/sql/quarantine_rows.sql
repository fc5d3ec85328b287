WITH typed AS (
  SELECT *, CAST(trunc(TRY_CAST(quantity AS DECIMAL(38,6))) AS INTEGER) AS q,
         TRY_CAST(price AS DECIMAL(10,2)) AS p, TRY_CAST(total_amount AS DECIMAL(10,2)) AS tr
  FROM transactions
), fixed AS (
  SELECT *, CASE WHEN tr IS NULL OR abs(tr - q * p) > 0.01 THEN q * p ELSE tr END AS tot FROM typed
)
SELECT transaction_id, customer_id, product_id, quantity, price, total_amount,
       transaction_date, status, source_file,
       list_filter([
         CASE WHEN NOT coalesce(p > 0, false) THEN 'bad_price' END,
         CASE WHEN NOT coalesce(q > 0, false) THEN 'bad_quantity' END,
         CASE WHEN NOT coalesce(tot > 0, false) THEN 'bad_total' END,
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
         CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
         CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END], lambda x: x IS NOT NULL)
         AS reasons
FROM fixed
WHERE NOT (coalesce(q > 0 AND p > 0 AND tot > 0, false)
           AND transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL)
