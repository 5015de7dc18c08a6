WITH {{looks}},
weekly AS (
    SELECT product_id, primary_category, discounted_price_usd::DOUBLE AS price,
        date_trunc('week', make_timestamp(epoch_us(scraped_at)))::DATE AS week_start
    FROM looks WHERE status = 'active' AND discounted_price_usd > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, week_start ORDER BY scraped_at DESC, snapshot_id DESC) = 1
),
links AS (
    SELECT now.primary_category, now.week_start, count(*) AS product_count, count(past.price) AS matched_count,
        geomean(now.price / past.price) AS weekly_ratio
    FROM weekly AS now LEFT JOIN weekly AS past
        ON (past.product_id, past.primary_category, past.week_start + 7)
            = (now.product_id, now.primary_category, now.week_start)
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(weekly_ratio, 1)) OVER (PARTITION BY primary_category ORDER BY week_start) AS price_index
FROM links
