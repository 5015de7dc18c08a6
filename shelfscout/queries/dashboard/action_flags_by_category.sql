WITH {{export_report}},
counts AS (
    SELECT primary_category, business_action_flag, count(*) AS product_count, known_r AS total_category_products
    FROM report GROUP BY ALL
)
SELECT *, row_number() OVER (
    ORDER BY total_category_products DESC, product_count DESC, primary_category, business_action_flag
) AS sort_position
FROM counts
