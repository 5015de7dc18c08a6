WITH {{looks}},
steps AS (
    SELECT *, discounted_price_usd AS price, lag(discounted_price_usd) OVER life AS old_price,
        lag(seller_id) OVER life AS old_seller
    FROM looks WHERE discounted_price_usd > 0
    WINDOW life AS (PARTITION BY product_id ORDER BY scraped_at, snapshot_id)
)
SELECT product_id, count(*) AS snapshot_count, count(*) FILTER (price <> old_price) AS price_changes,
    count(*) FILTER (seller_id <> old_seller) AS seller_switches, count(DISTINCT seller_id) AS seller_count,
    if(price_changes = 0, 0, stddev_pop(price) / avg(price)) AS price_variation,
    count(*) FILTER (status = 'out_of_stock') / count(*) AS out_of_stock_share
FROM steps GROUP BY product_id HAVING count(*) > 1
