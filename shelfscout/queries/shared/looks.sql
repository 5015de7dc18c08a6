{{feed}},
{{parsed}},
looks AS (SELECT * FROM parsed WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL)
