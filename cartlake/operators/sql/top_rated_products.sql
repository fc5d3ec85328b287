WITH r AS (
  SELECT DISTINCT ON (review_id) * FROM reviews
  WHERE review_date >= DATE '2025-03-01' AND review_date < DATE '2025-04-01'
), g AS (
  SELECT p.name, sum(r.rating) AS s, count(r.rating) AS n, count(*) AS review_count,
         count(*) FILTER (WHERE r.verified_purchase) AS verified_count
  FROM r JOIN products p ON r.product_id = p.product_id
  GROUP BY p.name
)
SELECT name,
       CASE WHEN n > 0 THEN (2 * 100 * s + n) // (2 * n) / 100.0 END AS avg_rating,
       CAST(review_count AS BIGINT) AS review_count, CAST(verified_count AS BIGINT) AS verified_count
FROM g WHERE review_count >= 10
ORDER BY avg_rating DESC NULLS LAST, review_count DESC, name
LIMIT 20
