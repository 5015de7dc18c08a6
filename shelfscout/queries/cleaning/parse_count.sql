WITH {{export}},
{{parsed}}
SELECT product_id, rating_count AS raw_text, coalesce(count_value, 0) AS parsed_value FROM numbers
