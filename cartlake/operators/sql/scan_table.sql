SELECT transaction_id, customer_id, total_amount, status
FROM clean_tx
WHERE make_date(year, month, day) BETWEEN DATE '2025-02-01' AND DATE '2025-02-07'
