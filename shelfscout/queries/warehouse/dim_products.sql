WITH {{export_staged}}
SELECT product_id, product_name, primary_category, sub_category FROM staged
