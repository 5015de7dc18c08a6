WITH {{export}},
{{parsed}}
SELECT product_id, actual_price_inr, actual_price_usd, discounted_price_inr, discounted_price_usd FROM parsed
