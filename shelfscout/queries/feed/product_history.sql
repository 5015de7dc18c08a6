WITH {{looks}},
instants AS (
    SELECT DISTINCT ON (product_id, scraped_at) * FROM looks ORDER BY product_id, scraped_at, snapshot_id DESC
),
starts AS (
    SELECT *, make_timestamp(epoch_us(scraped_at)) AS valid_from FROM instants
    WINDOW life AS (PARTITION BY product_id ORDER BY scraped_at)
    QUALIFY row_number() OVER life = 1
        OR actual_price_usd IS DISTINCT FROM lag(actual_price_usd) OVER life
        OR discounted_price_usd IS DISTINCT FROM lag(discounted_price_usd) OVER life
        OR status IS DISTINCT FROM lag(status) OVER life
)
SELECT product_id, (row_number() OVER life)::INTEGER AS version_number, actual_price_usd, discounted_price_usd, status,
    valid_from, lead(valid_from) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW life AS (PARTITION BY product_id ORDER BY valid_from)
