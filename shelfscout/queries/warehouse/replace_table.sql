SELECT {{listing_columns}} FROM listing_snapshots
