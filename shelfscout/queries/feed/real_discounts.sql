WITH {{looks}},
instants AS (
    SELECT product_id, epoch_us(scraped_at) AS seen, actual_price_usd,
        if(status = 'active' AND discounted_price_usd > 0, discounted_price_usd, NULL) AS price
    FROM looks QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at ORDER BY snapshot_id DESC) = 1
),
periods AS (SELECT *, lead(seen) OVER (PARTITION BY product_id ORDER BY seen) AS ends FROM instants),
held AS (
    SELECT product_id, now.actual_price_usd AS list_price, now.price AS current_price, past.price,
        greatest(past.ends - greatest(past.seen, now.seen - 720 * 3600000000), 0)::HUGEINT AS micros
    FROM periods AS now JOIN periods AS past USING (product_id)
    WHERE now.ends IS NULL AND now.price IS NOT NULL AND past.price IS NOT NULL
),
totals AS (
    SELECT product_id, list_price, current_price, sum(micros) AS covered,
        sum(micros * (price * 10000)::HUGEINT) AS paid, min(price) FILTER (micros > 0) AS lowest_price
    FROM held GROUP BY ALL
)
SELECT product_id, list_price, current_price, covered / 86400e6 AS covered_days,
    paid / nullif(covered, 0) / 10000 AS usual_price, lowest_price,
    CASE WHEN covered = 0 THEN 'unknown' WHEN current_price < lowest_price THEN 'new_low'
        WHEN (current_price * 10000)::HUGEINT * covered < paid THEN 'below_usual' ELSE 'no_bargain' END AS verdict
FROM totals
