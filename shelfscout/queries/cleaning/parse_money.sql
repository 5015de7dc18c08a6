WITH {{export}},
{{parsed}}
SELECT product_id, actual_price, discounted_price, list_value AS actual_price_inr, sale_value AS discounted_price_inr
FROM numbers
