WITH benchmarks AS (
    WITH {{export_report}}
    SELECT DISTINCT primary_category, known_r, known_s, sum_r, sum_n, sum_s FROM report
),
offers AS (
    WITH {{looks}}
    SELECT *, make_timestamp(epoch_us(scraped_at))::DATE AS alert_date FROM looks
    WHERE status = 'active' AND discounted_price_usd > 0
)
SELECT DISTINCT ON (product_id, alert_date) product_id, alert_date, snapshot_id, primary_category, discounted_price_usd
FROM offers JOIN benchmarks USING (primary_category)
WHERE (discounted_price_usd * 10000)::HUGEINT * known_s <= sum_s
    AND (rating * 100)::HUGEINT * known_r >= sum_r AND rating_count::HUGEINT * known_r >= sum_n
ORDER BY product_id, alert_date, discounted_price_usd, snapshot_id
