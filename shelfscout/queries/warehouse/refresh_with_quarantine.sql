WITH {{export_staged}},
{{violations}},
quarantine AS (
    SELECT product_id, string_agg(column_name || ':' || rule, ',' ORDER BY column_name || ':' || rule) AS broken_rules
    FROM violations GROUP BY product_id
),
products AS (
    SELECT *, actual_price_usd AS actual_price, discounted_price_usd AS discounted_price
    FROM staged ANTI JOIN quarantine USING (product_id) WHERE product_id IS NOT NULL
),
{{report}}
SELECT product_id, true AS quarantined, broken_rules, NULL::VARCHAR AS business_action_flag FROM quarantine
UNION ALL SELECT product_id, false, NULL, business_action_flag FROM report
