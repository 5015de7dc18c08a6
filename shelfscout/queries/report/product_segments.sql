WITH {{export_report}}
SELECT product_id, primary_category, category_product_segment, pricing_segment FROM report
