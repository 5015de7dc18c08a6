WITH {{files}},
{{parsed}},
judged AS (
    SELECT file_id, len(list_filter({{row_checks}}, lambda it: it.broken)) > 0 AS in_error FROM parsed
    UNION ALL SELECT file_id, true FROM bodies WHERE len(fields) <> len(header)
),
withdrawn AS (SELECT file_id FROM judged GROUP BY file_id HAVING 10 * count_if(in_error) > count(*)),
staged AS (
    SELECT DISTINCT ON (scope, product_id) * FROM parsed ANTI JOIN withdrawn USING (file_id)
    ORDER BY scope, product_id, rating_count DESC, {{tie_breaks}}
),
{{products}},
{{report}}
SELECT scope AS env, product_id, primary_category, discounted_price, business_action_flag FROM report
