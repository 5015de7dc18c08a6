WITH {{feed}},
{{parsed}}
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_date, primary_category, count(*) AS snapshot_count,
    min(discounted_price_usd) AS min_price, max(discounted_price_usd) AS max_price,
    sum(discounted_price_usd * 10000)::HUGEINT / (count(discounted_price_usd) * 10000) AS avg_price
FROM parsed WHERE epoch_us(received_at) - epoch_us(scraped_at) <= 48 * 3600000000
GROUP BY ALL
