WITH {{looks}}
SELECT snapshot_id, product_id, make_timestamp(epoch_us(looks.scraped_at)) AS scraped_at,
    lag(discounted_price_usd) OVER (PARTITION BY product_id ORDER BY looks.scraped_at, snapshot_id) AS old_price,
    discounted_price_usd AS new_price
FROM looks
WHERE discounted_price_usd > 0 AND epoch_us(received_at) - epoch_us(looks.scraped_at) <= 48 * 3600000000
QUALIFY new_price <= old_price * 0.9
