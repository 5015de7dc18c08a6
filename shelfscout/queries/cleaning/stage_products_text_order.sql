WITH {{export}},
{{parsed}}
SELECT DISTINCT ON (product_id) {{staged_columns}}
FROM parsed ORDER BY product_id, raw_count DESC NULLS LAST, {{tie_breaks}}
