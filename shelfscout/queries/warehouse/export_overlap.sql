WITH {{records}},
held AS (
    SELECT env, file_id, count(*) AS copies,
        [product_id, product_name, category, actual_price, discounted_price, discount_percentage, rating, rating_count]
            AS listing
    FROM records GROUP BY ALL
),
placed AS (
    SELECT *, min(file_id) OVER alike AS first_file, count(*) OVER alike AS holders
    FROM held WINDOW alike AS (PARTITION BY env, listing)
),
exports AS (
    SELECT env, file_id, sum(copies)::BIGINT AS record_count, count(*) AS listing_count,
        count(*) FILTER (first_file = file_id) AS new_count, count(*) FILTER (holders = 1) AS only_count,
        list(listing ORDER BY listing) AS listings
    FROM placed GROUP BY env, file_id
)
SELECT env, file_id, record_count, listing_count, new_count, only_count,
    'export_' || nullif(min(file_id) OVER (PARTITION BY env, listings), file_id) || '.csv' AS copy_of
FROM exports
