products AS (
    SELECT scope, product_id, product_name, primary_category, sub_category, category, rating, rating_count,
        actual_price_usd AS actual_price, discounted_price_usd AS discounted_price
    FROM staged WHERE product_id IS NOT NULL
)
