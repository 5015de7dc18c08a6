WITH {{export_staged}},
{{products}}
SELECT primary_category, sub_category, count(*) AS product_count,
    row_number() OVER (ORDER BY count(*) DESC, primary_category, sub_category) AS sort_position
FROM products GROUP BY primary_category, sub_category
