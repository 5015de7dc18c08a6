product_id, product_name, category, actual_price, discounted_price, discount_percentage, rating, rating_count
