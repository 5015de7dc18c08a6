WITH {{export_report}}
SELECT DISTINCT primary_category, avg_price_by_category, avg_discounted_price_by_category, category_avg_discount_pct
FROM report
