-- One catalog row per product_id: the least listing, typed and trimmed.
SELECT product_id, trim(name) AS name, trim(category) AS category, trim(brand) AS brand,
       CAST(price AS DECIMAL(10,2)) AS price, CAST(stock AS INTEGER) AS stock,
       CAST(weight_kg AS DECIMAL(5,2)) AS weight_kg, CAST(rating AS DECIMAL(2,1)) AS rating,
       CAST(review_count AS INTEGER) AS review_count, is_active
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY product_id
           ORDER BY price NULLS LAST, stock NULLS LAST, name NULLS LAST, category NULLS LAST,
                    brand NULLS LAST, weight_kg NULLS LAST, rating NULLS LAST,
                    review_count NULLS LAST, is_active NULLS LAST) AS rn
  FROM products)
WHERE rn = 1
