WITH {{export_queue}}
SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY queue_position) AS view_position,
    product_id, sourcing_flag, arbitrage_spread, count(*) OVER (PARTITION BY view_id) AS match_count
FROM dashboard_views JOIN queue ON category LIKE category_filter AND sourcing_flag LIKE flag_filter
WHERE search_term IS NULL
    OR contains(lower(product_id), lower(search_term)) OR contains(lower(product_name), lower(search_term))
    OR contains(lower(category), lower(search_term)) OR contains(lower(sourcing_flag), lower(search_term))
QUALIFY (view_position + 9) // 10 = page_number
