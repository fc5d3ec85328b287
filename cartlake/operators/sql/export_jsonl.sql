SELECT review_id, product_id, customer_id, rating, review_text, review_date, verified_purchase,
       helpful_votes
FROM (SELECT DISTINCT * FROM reviews)
