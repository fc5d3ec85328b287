SELECT 'reviews' AS table_name, 'rating' AS "column",
       CAST(min(rating) AS DOUBLE) AS observed_min, CAST(max(rating) AS DOUBLE) AS observed_max,
       1.0 AS lo, 5.0 AS hi,
       CAST(count(*) FILTER (WHERE rating < 1 OR rating > 5) AS BIGINT) AS out_of_range,
       coalesce(min(rating) >= 1 AND max(rating) <= 5, min(rating) IS NULL) AS passed
FROM reviews
