WITH {{export_report}}
SELECT product_id, rating_delta, volume_pct_delta, item_discount_pct FROM report
