WITH {{export_staged}},
{{violations}}
SELECT product_id, column_name FROM violations WHERE rule = 'not_null'
