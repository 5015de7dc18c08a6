listings AS (
    SELECT unnest(['before', 'after']) AS scope, {{listing_columns}} FROM raw_listings
    UNION ALL SELECT 'after', {{listing_columns}} FROM listing_snapshots
)
