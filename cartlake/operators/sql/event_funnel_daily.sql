SELECT date, total_page_views, total_product_views, total_add_to_carts, total_checkouts,
       total_purchases,
       CASE WHEN total_page_views > 0 THEN (20000 * total_product_views + total_page_views) // (2 * total_page_views) / 100.0 END AS view_to_product_pct,
       CASE WHEN total_product_views > 0 THEN (20000 * total_add_to_carts + total_product_views) // (2 * total_product_views) / 100.0 END AS product_to_cart_pct,
       CASE WHEN total_add_to_carts > 0 THEN (20000 * total_checkouts + total_add_to_carts) // (2 * total_add_to_carts) / 100.0 END AS cart_to_checkout_pct,
       CASE WHEN total_checkouts > 0 THEN (20000 * total_purchases + total_checkouts) // (2 * total_checkouts) / 100.0 END AS checkout_to_purchase_pct,
       CASE WHEN total_page_views > 0 THEN (20000 * total_purchases + total_page_views) // (2 * total_page_views) / 100.0 END AS overall_pct
FROM funnel_counts
