WITH {{export_staged}}
SELECT snapshot_id, product_id, make_timestamp(epoch_us(received_at)) AS received_at
FROM listing_snapshots ANTI JOIN staged USING (product_id) WHERE product_id IS NOT NULL
