WITH {{records}},
listings AS (SELECT 1 AS scope, * FROM records WHERE env = 'prod' UNION ALL SELECT 2, * FROM records),
{{staged}},
{{violations}},
{{products}},
{{report}}
SELECT product_id, scope AS load_number, primary_category, discounted_price, business_action_flag
FROM report
WHERE scope = (SELECT max(number) FROM (VALUES (1), (2)) AS loads(number)
    WHERE number NOT IN (SELECT scope FROM violations))
