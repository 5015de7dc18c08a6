WITH {{looks}},
offers AS (
    SELECT *,
        min(discounted_price_usd) OVER (PARTITION BY product_id) AS lowest,
        count(DISTINCT seller_id) OVER (PARTITION BY product_id) > 1 AS contested
    FROM looks WHERE seller_id IS NOT NULL AND discounted_price_usd > 0
)
SELECT seller_id, count(*) AS offer_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (status = 'out_of_stock') / count(*) AS out_of_stock_share,
    count(DISTINCT product_id) FILTER (contested) AS contested_count,
    count(DISTINCT product_id) FILTER (contested AND discounted_price_usd = lowest) AS cheapest_count
FROM offers GROUP BY seller_id
