product_id, product_name, primary_category, sub_category, rating, rating_count, actual_price, discounted_price,
avg_rating_by_category, avg_rating_count_by_category, avg_price_by_category, avg_discounted_price_by_category,
category_product_segment, pricing_segment, business_action_flag,
rating_delta, volume_pct_delta, item_discount_pct, category_avg_discount_pct
