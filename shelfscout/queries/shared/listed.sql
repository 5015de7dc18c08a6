{{looks}},
latest AS (SELECT DISTINCT ON (product_id) * FROM looks ORDER BY product_id, scraped_at DESC, snapshot_id DESC),
listed AS (SELECT * FROM latest WHERE status IS DISTINCT FROM 'delisted')
