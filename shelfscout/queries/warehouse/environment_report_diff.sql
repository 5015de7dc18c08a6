WITH {{files}},
{{staged}},
{{products}},
{{report}},
sides AS (
    SELECT product_id,
        max(business_action_flag) FILTER (scope = 'dev') AS dev_flag,
        max(business_action_flag) FILTER (scope = 'prod') AS prod_flag,
        max(discounted_price) FILTER (scope = 'dev') AS dev_price,
        max(discounted_price) FILTER (scope = 'prod') AS prod_price
    FROM report GROUP BY product_id
)
SELECT product_id,
    CASE WHEN prod_flag IS NULL THEN 'only_dev' WHEN dev_flag IS NULL THEN 'only_prod'
        WHEN dev_flag <> prod_flag THEN 'flag' ELSE 'price' END AS difference,
    dev_flag, prod_flag, dev_price, prod_price
FROM sides WHERE dev_flag IS DISTINCT FROM prod_flag OR dev_price IS DISTINCT FROM prod_price
