-- Sessions at each stage of the purchase funnel per day over the last 7 days
WITH sessions AS (
  SELECT to_date(timestamp) AS date, session_id, collect_set(event_type) AS steps
  FROM clickstream
  WHERE timestamp >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 7 DAYS
  GROUP BY 1, 2
), stages AS (
  SELECT date, count_if(array_contains(steps, 'page_view')) AS sessions_with_pageview,
         count_if(array_contains(steps, 'product_view')) AS sessions_with_product_view,
         count_if(array_contains(steps, 'add_to_cart')) AS sessions_with_add_to_cart,
         count_if(array_contains(steps, 'checkout_start')) AS sessions_with_checkout,
         count_if(array_contains(steps, 'purchase')) AS sessions_with_purchase
  FROM sessions GROUP BY 1
)
SELECT *,
       (20000 * sessions_with_product_view + sessions_with_pageview) DIV nullif(2 * sessions_with_pageview, 0) / 100.0D AS pageview_to_product_rate,
       (20000 * sessions_with_add_to_cart + sessions_with_product_view) DIV nullif(2 * sessions_with_product_view, 0) / 100.0D AS product_to_cart_rate,
       (20000 * sessions_with_checkout + sessions_with_add_to_cart) DIV nullif(2 * sessions_with_add_to_cart, 0) / 100.0D AS cart_to_checkout_rate,
       (20000 * sessions_with_purchase + sessions_with_checkout) DIV nullif(2 * sessions_with_checkout, 0) / 100.0D AS checkout_to_purchase_rate,
       (20000 * sessions_with_purchase + sessions_with_pageview) DIV nullif(2 * sessions_with_pageview, 0) / 100.0D AS overall_conversion_rate,
       sessions_with_pageview - sessions_with_product_view AS dropoff_after_pageview,
       sessions_with_product_view - sessions_with_add_to_cart AS dropoff_after_product_view,
       sessions_with_add_to_cart - sessions_with_checkout AS dropoff_after_add_to_cart,
       sessions_with_checkout - sessions_with_purchase AS dropoff_after_checkout
FROM stages
