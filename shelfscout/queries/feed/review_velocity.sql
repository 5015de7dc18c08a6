WITH {{looks}},
ends AS (
    SELECT product_id, last(primary_category ORDER BY scraped_at, snapshot_id) AS primary_category,
        last(rating_count::BIGINT ORDER BY scraped_at, snapshot_id)
            - first(rating_count ORDER BY scraped_at, snapshot_id)
            AS ratings_gained,
        epoch_us(max(scraped_at)) - epoch_us(min(scraped_at)) AS micros
    FROM looks WHERE rating_count > 0 GROUP BY product_id
)
SELECT product_id, primary_category, ratings_gained, ratings_gained::DOUBLE * 86400000000 / micros AS daily_gain,
    rank() OVER (PARTITION BY primary_category ORDER BY daily_gain DESC) AS category_rank
FROM ends WHERE micros >= 7 * 86400000000
