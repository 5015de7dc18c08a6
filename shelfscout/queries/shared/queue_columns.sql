row_number() OVER (
    ORDER BY business_action_flag <> 'Prime Arbitrage Snipe', business_action_flag <> 'Potential Hidden Gem',
        item_discount_pct DESC NULLS LAST, product_id
) AS queue_position,
product_id, product_name, primary_category AS category, business_action_flag AS sourcing_flag, rating,
rating_count AS reviews_volume, actual_price AS msrp, discounted_price AS current_discounted_price,
arbitrage_spread, item_discount_pct / 100 AS discount_percentage
