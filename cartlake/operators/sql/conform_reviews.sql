SELECT review_id, product_id, customer_id, rating, review_text, review_date, verified_purchase,
       helpful_votes, CAST(year(review_date) AS INTEGER) AS year,
       CAST(month(review_date) AS INTEGER) AS month
FROM (SELECT DISTINCT * FROM reviews)
