WITH {{export}},
{{parsed}}
SELECT product_id, discount_percentage AS raw_text, (percent_value * 100)::BIGINT / 10000 AS parsed_value FROM numbers
