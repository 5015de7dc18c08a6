WITH {{export}},
{{parsed}},
versions AS (SELECT {{staged_columns}}, count(*) AS copies FROM parsed WHERE product_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY product_id ORDER BY rating_count DESC) AS place FROM versions)
SELECT product_id, sum(copies)::BIGINT AS record_count, count(*) AS version_count,
    count(DISTINCT primary_category) AS category_count, min(discounted_price_usd) AS min_price,
    max(discounted_price_usd) AS max_price, count(*) FILTER (place = 1) AS tied_versions
FROM ranked GROUP BY product_id HAVING count(*) > 1
