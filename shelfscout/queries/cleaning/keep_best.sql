WITH {{feed}},
{{parsed}}
SELECT DISTINCT ON (product_id) snapshot_id, make_timestamp(epoch_us(scraped_at)) AS scraped_at,
    make_timestamp(epoch_us(received_at)) AS received_at, seller_id, status, {{listing_columns}}
FROM numbers ORDER BY product_id, coalesce(count_value, 0) DESC, snapshot_id
