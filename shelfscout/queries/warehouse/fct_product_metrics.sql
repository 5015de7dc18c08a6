WITH {{export_staged}}
SELECT product_id, rating, rating_count, actual_price_inr, actual_price_usd,
    discounted_price_inr, discounted_price_usd, discount_percentage
FROM staged
