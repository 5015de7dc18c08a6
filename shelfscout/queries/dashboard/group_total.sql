WITH {{export_report}}
SELECT primary_category, business_action_flag, count(*) AS product_count, known_r AS total_category_products
FROM report GROUP BY ALL
