listings AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(scraped_at)))::DATE AS scope, *
    FROM listing_snapshots WHERE scraped_at IS NOT NULL
),
{{staged}},
{{products}},
{{report}}
