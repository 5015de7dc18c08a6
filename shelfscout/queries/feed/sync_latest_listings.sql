WITH {{listed}}
SELECT product_id, snapshot_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at, seller_id, status,
    discounted_price_usd, rating, rating_count
FROM listed
