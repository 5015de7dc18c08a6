{{parsed}},
staged AS (
    SELECT DISTINCT ON (scope, product_id) * FROM parsed ORDER BY scope, product_id, rating_count DESC, {{tie_breaks}}
)
