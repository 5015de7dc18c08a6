WITH {{export_report}}
SELECT product_id, primary_category, rating, rating_count, actual_price, discounted_price, avg_rating_by_category,
    avg_rating_count_by_category, avg_price_by_category, avg_discounted_price_by_category
FROM report
