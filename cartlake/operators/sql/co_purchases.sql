WITH b AS (SELECT DISTINCT customer_id, product_id FROM clean_tx WHERE status = 'completed'),
cnt AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT product_a, product_b, CAST(support AS BIGINT) AS support,
       support / ca.c AS confidence, support * n.n / (ca.c * cb.c) AS lift
FROM pairs JOIN cnt ca ON ca.product_id = product_a JOIN cnt cb ON cb.product_id = product_b, n
