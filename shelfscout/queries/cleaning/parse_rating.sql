WITH {{export}},
{{parsed}}
SELECT product_id, rating AS raw_text, coalesce(rating_value, 0)::DECIMAL(10,2) AS parsed_value FROM numbers
