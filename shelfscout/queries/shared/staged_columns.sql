product_id, product_name, primary_category, sub_category, actual_price_inr, actual_price_usd,
discounted_price_inr, discounted_price_usd, discount_percentage, rating, rating_count
