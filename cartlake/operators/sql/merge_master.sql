WITH rv AS (
  SELECT product_id, count(*) AS c, CAST(sum(rating) AS DOUBLE) / count(rating) AS a
  FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1
), act AS (
  SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d,
         count(DISTINCT session_id) AS s, count(*) AS e
  FROM clickstream WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT t.transaction_id, t.customer_id, t.product_id, t.transaction_date, t.status, t.total_amount,
       p.name AS product_name, p.category, p.brand,
       CAST(coalesce(rv.c, 0) AS BIGINT) AS review_count, rv.a AS avg_review_rating,
       CAST(coalesce(act.s, 0) AS BIGINT) AS sessions_that_day,
       CAST(coalesce(act.e, 0) AS BIGINT) AS events_that_day
FROM clean_tx t
LEFT JOIN conformed_products p ON p.product_id = t.product_id
LEFT JOIN rv ON rv.product_id = t.product_id
LEFT JOIN act ON act.customer_id = t.customer_id AND act.d = CAST(t.transaction_date AS DATE)
