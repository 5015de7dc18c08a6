WITH {{export}},
{{parsed}}
SELECT product_id, category, primary_category, sub_category FROM parsed
