WITH {{export_report}}
SELECT product_id, discounted_price, avg_price_by_category, avg_discounted_price_by_category, pricing_segment
FROM report
