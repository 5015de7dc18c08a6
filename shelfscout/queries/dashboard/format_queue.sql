WITH {{export_queue}},
cents AS (
    SELECT * REPLACE (
        round(msrp * 100)::BIGINT AS msrp, round(current_discounted_price * 100)::BIGINT AS current_discounted_price,
        round(arbitrage_spread * 100)::BIGINT AS arbitrage_spread
    )
    FROM queue
)
SELECT queue_position, product_id, left(product_name, 80) AS product_name, sourcing_flag, rating,
    format('{:,}', reviews_volume) AS reviews_volume,
    format('{}${:,}.{:02d}', if(msrp < 0, '-', ''), abs(msrp) // 100, abs(msrp) % 100) AS msrp,
    format('{}${:,}.{:02d}', if(current_discounted_price < 0, '-', ''),
        abs(current_discounted_price) // 100, abs(current_discounted_price) % 100) AS current_discounted_price,
    format('{}${:,}.{:02d}', if(arbitrage_spread < 0, '-', ''),
        abs(arbitrage_spread) // 100, abs(arbitrage_spread) % 100) AS arbitrage_spread,
    format('{:.1f}%', discount_percentage * 100) AS discount_percentage
FROM cents
