WITH {{export_report}}
SELECT product_id, rating, avg_rating_by_category, rating_count, avg_rating_count_by_category, category_product_segment
FROM report
