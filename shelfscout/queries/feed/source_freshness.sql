WITH {{listed}},
aged AS (SELECT *, (SELECT epoch_us(max(received_at)) FROM listing_snapshots) - epoch_us(scraped_at) AS age FROM listed)
SELECT primary_category, count(*) AS product_count, make_timestamp(epoch_us(max(scraped_at))) AS newest_scrape,
    make_timestamp(epoch_us(min(scraped_at))) AS oldest_scrape, count(*) FILTER (age > 168 * 3600000000) AS stale_count,
    bool_or(age <= 48 * 3600000000) AS is_fresh
FROM aged GROUP BY primary_category
