WITH baskets AS (SELECT DISTINCT customer_id, product_id FROM clean_tx WHERE status = 'completed'),
scores AS (
  SELECT b.customer_id, c.product_b AS product_id, round(sum(c.confidence), 6) AS score
  FROM baskets b JOIN co_purchases c ON c.product_a = b.product_id GROUP BY 1, 2
), best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
  FROM scores ANTI JOIN baskets USING (customer_id, product_id)
)
SELECT customer_id, rank, product_id, score FROM best WHERE rank <= 10
