WITH parents AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
r AS (SELECT DISTINCT * FROM reviews)
SELECT 'transactions' AS child_table, 'products' AS parent_table, 'product_id' AS key_column,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM parents)) AS BIGINT) AS orphans,
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM parents)) = 0 AS passed
FROM clean_tx
UNION ALL
SELECT 'reviews', 'products', 'product_id', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM parents)) AS BIGINT),
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM parents)) = 0
FROM r
