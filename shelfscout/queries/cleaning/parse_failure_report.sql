WITH {{export}},
{{parsed}},
cells AS (
    SELECT 'actual_price' AS name, actual_price AS value, list_value IS NOT NULL AS parses FROM numbers
    UNION ALL SELECT 'discounted_price', discounted_price, sale_value IS NOT NULL FROM numbers
    UNION ALL SELECT 'discount_percentage', discount_percentage, percent_value IS NOT NULL FROM numbers
    UNION ALL SELECT 'rating', rating, rating_value IS NOT NULL FROM numbers
    UNION ALL SELECT 'rating_count', rating_count, count_value IS NOT NULL FROM numbers
),
worst AS (
    SELECT DISTINCT ON (name) name, value AS top_bad_value, count(*) AS top_bad_count
    FROM cells WHERE value IS NOT NULL AND NOT parses GROUP BY name, value ORDER BY name, top_bad_count DESC, value
)
SELECT name AS column_name, count(parses) - count(value) AS missing_count,
    count(value) FILTER (NOT parses) AS unparseable_count, count(value) FILTER (parses) AS parsed_count,
    top_bad_value, top_bad_count
FROM (SELECT unnest(['actual_price', 'discounted_price', 'discount_percentage', 'rating', 'rating_count']) AS name)
LEFT JOIN cells USING (name) LEFT JOIN worst USING (name)
GROUP BY ALL
