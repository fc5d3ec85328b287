SELECT date, sessions_with_pageview, sessions_with_product_view, sessions_with_add_to_cart,
       sessions_with_checkout, sessions_with_purchase,
       CASE WHEN sessions_with_pageview > 0 THEN (20000 * sessions_with_product_view + sessions_with_pageview) // (2 * sessions_with_pageview) / 100.0 END AS pageview_to_product_rate,
       CASE WHEN sessions_with_product_view > 0 THEN (20000 * sessions_with_add_to_cart + sessions_with_product_view) // (2 * sessions_with_product_view) / 100.0 END AS product_to_cart_rate,
       CASE WHEN sessions_with_add_to_cart > 0 THEN (20000 * sessions_with_checkout + sessions_with_add_to_cart) // (2 * sessions_with_add_to_cart) / 100.0 END AS cart_to_checkout_rate,
       CASE WHEN sessions_with_checkout > 0 THEN (20000 * sessions_with_purchase + sessions_with_checkout) // (2 * sessions_with_checkout) / 100.0 END AS checkout_to_purchase_rate,
       CASE WHEN sessions_with_pageview > 0 THEN (20000 * sessions_with_purchase + sessions_with_pageview) // (2 * sessions_with_pageview) / 100.0 END AS overall_conversion_rate,
       sessions_with_pageview - sessions_with_product_view AS dropoff_after_pageview,
       sessions_with_product_view - sessions_with_add_to_cart AS dropoff_after_product_view,
       sessions_with_add_to_cart - sessions_with_checkout AS dropoff_after_add_to_cart,
       sessions_with_checkout - sessions_with_purchase AS dropoff_after_checkout
FROM funnel_counts
