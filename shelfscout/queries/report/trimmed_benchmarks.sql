WITH RECURSIVE {{export_staged}},
trims AS (
    SELECT primary_category, 0 AS step, (discounted_price_usd * 10000)::HUGEINT AS price
    FROM staged WHERE product_id IS NOT NULL AND discounted_price_usd IS NOT NULL
    UNION ALL
    SELECT primary_category, step + 1, price
    FROM (
        SELECT *, (k * price - total) * (k * price - total) > 16 * (k * squares - total * total) AS far
        FROM (
            SELECT *, count(*) OVER kept AS k, sum(price) OVER kept AS total, sum(price * price) OVER kept AS squares
            FROM trims WINDOW kept AS (PARTITION BY primary_category)
        )
    )
    QUALIFY bool_or(far) OVER (PARTITION BY primary_category) AND NOT far
),
steps AS (
    SELECT primary_category, step, count(*) AS size, sum(price) / (count(*) * 10000) AS mean FROM trims GROUP BY ALL
)
SELECT primary_category, max(size) AS priced_count, min(size) AS kept_count, max(step) AS rounds,
    arg_min(mean, step) AS plain_mean, arg_max(mean, step) AS trimmed_mean
FROM steps GROUP BY primary_category
