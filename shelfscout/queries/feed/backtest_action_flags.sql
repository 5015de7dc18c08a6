WITH {{looks}},
cutoffs AS (SELECT '2025-01-13'::DATE + 7 * week::INTEGER AS scope FROM range(8) AS weeks(week)),
timed AS (SELECT * FROM (SELECT * EXCLUDE (scope) FROM looks), cutoffs),
known AS (
    SELECT * FROM timed WHERE greatest(epoch_us(scraped_at), epoch_us(received_at)) < epoch_us(scope)
    QUALIFY row_number() OVER (PARTITION BY scope, product_id ORDER BY scraped_at DESC, snapshot_id DESC) = 1
),
staged AS (SELECT * FROM known WHERE status IS DISTINCT FROM 'delisted'),
{{products}},
{{report}},
outcomes AS (
    SELECT * FROM timed WHERE epoch_us(scraped_at) >= epoch_us(scope) AND epoch_us(scraped_at) < epoch_us(scope + 28)
    QUALIFY row_number() OVER (PARTITION BY scope, product_id ORDER BY scraped_at DESC, snapshot_id DESC) = 1
)
SELECT scope AS cutoff_date, business_action_flag, count(*) AS product_count, count(snapshot_id) AS observed_count,
    count(*) FILTER (status = 'delisted') AS delisted_count,
    geomean(CASE WHEN discounted_price_usd > 0 AND discounted_price > 0 THEN discounted_price_usd / discounted_price END)
        AS price_ratio,
    median(outcomes.rating_count::BIGINT - report.rating_count)
        FILTER (outcomes.rating_count > 0 AND report.rating_count > 0) AS median_ratings_gained
FROM report LEFT JOIN outcomes USING (scope, product_id) GROUP BY ALL
