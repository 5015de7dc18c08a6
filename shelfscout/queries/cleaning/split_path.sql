SELECT product_id, category, generate_subscripts(levels, 1)::INTEGER AS depth, unnest(levels) AS level
FROM (SELECT *, string_split(category, '|') AS levels FROM raw_listings)
