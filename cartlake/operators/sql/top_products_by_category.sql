WITH per AS (
  SELECT p.category, t.product_id, sum(t.total_amount) AS revenue, sum(t.quantity) AS units
  FROM clean_tx t JOIN conformed_products p ON t.product_id = p.product_id
  WHERE t.status = 'completed'
  GROUP BY p.category, t.product_id
), ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank
  FROM per
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units
FROM ranked_products WHERE rank <= 5
