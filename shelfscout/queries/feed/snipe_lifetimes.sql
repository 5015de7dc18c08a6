WITH benchmarks AS (
    WITH {{export_report}}
    SELECT DISTINCT primary_category, known_r, known_s, sum_r, sum_n, sum_s FROM report
),
judged AS (
    WITH {{looks}}
    SELECT DISTINCT ON (product_id, scraped_at) product_id, epoch_us(scraped_at) AS seen, primary_category,
        coalesce(status = 'active' AND discounted_price_usd > 0
            AND (discounted_price_usd * 10000)::HUGEINT * known_s <= sum_s
            AND (rating * 100)::HUGEINT * known_r >= sum_r AND rating_count::HUGEINT * known_r >= sum_n, false) AS snipe
    FROM looks LEFT JOIN benchmarks USING (primary_category) ORDER BY product_id, scraped_at, snapshot_id DESC
),
-- The looks of one spell share the time of the next look that is no snipe.
bounded AS (
    SELECT *, min(seen) FILTER (NOT snipe) OVER (PARTITION BY product_id ORDER BY seen DESC) AS ended_at FROM judged
),
spells AS (
    SELECT arg_min(primary_category, seen) AS primary_category, ended_at,
        ((coalesce(ended_at, max(seen)) - min(seen)) // 86400000000)::INTEGER AS length_days
    FROM bounded WHERE snipe GROUP BY product_id, ended_at
),
counts AS (
    SELECT primary_category, length_days,
        (sum(count(*)) OVER (PARTITION BY primary_category ORDER BY length_days DESC))::BIGINT AS at_risk,
        count(ended_at) AS ended_count, count(*) - count(ended_at) AS open_count
    FROM spells GROUP BY primary_category, length_days
)
SELECT *, product((at_risk - ended_count) / at_risk) OVER (PARTITION BY primary_category ORDER BY length_days) AS survival
FROM counts
