WITH {{export_report}}
SELECT product_id, actual_price, discounted_price, item_discount_pct FROM report
