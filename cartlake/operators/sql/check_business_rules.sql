WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE abs(total_amount - quantity * price) > 0.01) AS v1,
         count(*) FILTER (WHERE quantity <= 0) AS v2,
         count(*) FILTER (WHERE price <= 0) AS v3,
         count(*) FILTER (WHERE transaction_date > TIMESTAMP '2025-04-01 00:00:00') AS v4,
         count(*) FILTER (WHERE status NOT IN ('completed', 'returned', 'refunded')) AS v5
  FROM clean_tx
), r AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE rating < 1 OR rating > 5) AS v1,
         count(*) FILTER (WHERE helpful_votes < 0) AS v2
  FROM (SELECT DISTINCT * FROM reviews)
), rules AS (
  SELECT 'transactions' AS table_name, 'total_matches' AS rule, n AS rows, v1 AS violations FROM t
  UNION ALL SELECT 'transactions', 'positive_quantity', n, v2 FROM t
  UNION ALL SELECT 'transactions', 'positive_price', n, v3 FROM t
  UNION ALL SELECT 'transactions', 'no_future_dates', n, v4 FROM t
  UNION ALL SELECT 'transactions', 'normalised_status', n, v5 FROM t
  UNION ALL SELECT 'reviews', 'rating_range', n, v1 FROM r
  UNION ALL SELECT 'reviews', 'votes_non_negative', n, v2 FROM r
)
SELECT table_name, rule, CAST(rows AS BIGINT) AS rows, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM rules
