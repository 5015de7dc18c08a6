listings AS (SELECT DISTINCT '' AS scope, * FROM listing_snapshots)
