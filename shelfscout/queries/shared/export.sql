listings AS (SELECT '' AS scope, * FROM raw_listings)
