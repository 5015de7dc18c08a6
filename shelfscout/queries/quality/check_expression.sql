WITH {{export_staged}},
{{violations}}
SELECT product_id, column_name,
    if(column_name LIKE '%inr', actual_price_inr, actual_price_usd)::DECIMAL(13,4) AS actual_price,
    if(column_name LIKE '%inr', discounted_price_inr, discounted_price_usd)::DECIMAL(13,4) AS discounted_price
FROM violations WHERE rule = 'expression'
