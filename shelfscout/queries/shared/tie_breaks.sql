discounted_price_inr NULLS LAST, actual_price_inr NULLS LAST, rating, discount_percentage NULLS LAST,
product_name NULLS LAST, primary_category, sub_category, category NULLS LAST
