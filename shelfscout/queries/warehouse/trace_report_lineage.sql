WITH {{files}},
{{staged}},
{{products}},
{{report}},
sources AS (
    SELECT DISTINCT ON (scope, product_id) scope, product_id, file_id, record_number
    FROM parsed
    ORDER BY scope, product_id, rating_count DESC, discounted_price_inr NULLS LAST, actual_price_inr NULLS LAST, rating,
        discount_percentage NULLS LAST, product_name NULLS LAST, primary_category, sub_category, file_id, record_number
),
counts AS (
    SELECT scope, product_id, count(*) AS record_count, count(DISTINCT file_id) AS file_count FROM listings GROUP BY ALL
)
SELECT env, product_id, business_action_flag, report.discounted_price, file_id, record_number,
    listings.discounted_price AS raw_discounted_price, record_count, file_count
FROM report JOIN sources USING (scope, product_id) JOIN counts USING (scope, product_id)
JOIN listings USING (scope, product_id, file_id, record_number)
