WITH r AS (SELECT DISTINCT * FROM reviews), per AS (
  SELECT rating, count(*) AS reviews FROM r GROUP BY rating
), overall AS (
  SELECT count(*) AS n, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
         count(*) FILTER (WHERE verified_purchase) AS verified FROM r
)
SELECT per.rating, CAST(per.reviews AS BIGINT) AS reviews,
       (20000 * per.reviews + overall.n) // (2 * overall.n) / 100.0 AS pct,
       overall.avg_rating,
       (20000 * overall.verified + overall.n) // (2 * overall.n) / 100.0 AS verified_pct
FROM per, overall
