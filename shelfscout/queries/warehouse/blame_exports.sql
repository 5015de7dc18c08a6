WITH {{files}},
{{parsed}},
ranked AS (
    SELECT scope, product_id, file_id, record_number, row({{staged_columns}}) AS staged_values,
        nullif(array_to_string(list_sort(list_transform(list_filter({{row_checks}}, lambda it: it.broken),
            lambda it: it.column_name || ':' || it.rule)), ','), '') AS broken_rules,
        row_number() OVER (
            PARTITION BY scope, product_id
            ORDER BY rating_count DESC, discounted_price_inr NULLS LAST, actual_price_inr NULLS LAST, rating,
                discount_percentage NULLS LAST, product_name NULLS LAST, primary_category, sub_category,
                file_id, record_number
        ) AS place
    FROM parsed
),
winners AS (
    SELECT DISTINCT ON (best.scope, best.product_id) best.*, other.place AS other_place,
        other.staged_values AS other_values, other.broken_rules AS other_rules
    FROM ranked AS best LEFT JOIN ranked AS other ON other.scope = best.scope
        AND other.product_id IS NOT DISTINCT FROM best.product_id AND other.file_id <> best.file_id
    WHERE best.place = 1
    ORDER BY best.scope, best.product_id, other.place
),
exports AS (SELECT scope, file_id, count(*) AS record_count FROM listings GROUP BY ALL)
SELECT scope AS env, file_id, record_count, count(place) AS won_count, count(broken_rules) AS broken_count,
    min(record_number) FILTER (broken_rules IS NOT NULL) AS first_broken_record,
    arg_min(broken_rules, record_number) FILTER (broken_rules IS NOT NULL) AS broken_rules,
    count(place) - count(other_place) AS lost_count,
    count(other_place) FILTER (other_values IS DISTINCT FROM staged_values) AS changed_count,
    count(other_rules) AS broken_without_count
FROM exports LEFT JOIN winners USING (scope, file_id) GROUP BY scope, file_id, record_count
