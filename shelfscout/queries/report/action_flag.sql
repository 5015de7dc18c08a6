WITH {{export_report}}
SELECT product_id, rating, rating_count, discounted_price, avg_rating_by_category, avg_rating_count_by_category,
    avg_price_by_category, avg_discounted_price_by_category, business_action_flag
FROM report
