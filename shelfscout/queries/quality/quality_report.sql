WITH {{export_staged}},
{{violations}},
-- Staging has one row per id and both marts are cut from it, so 'unique' and 'relationship' find nothing.
rules AS (
    SELECT unnest(tables) AS table_name, column_name, rule
    FROM (
        SELECT unnest(columns) AS column_name, rule, tables
        FROM (VALUES
            (['product_id'], 'not_null', ['stg_products', 'dim_products', 'fct_product_metrics']),
            (['product_id'], 'unique', ['stg_products', 'dim_products']),
            (['product_id'], 'relationship', ['fct_product_metrics']),
            (['product_name', 'primary_category'], 'not_null', ['stg_products', 'dim_products']),
            (['discount_percentage'], 'not_null', ['stg_products']),
            (['discount_percentage'], 'range', ['stg_products']),
            (['rating', 'rating_count'], 'not_null', ['stg_products', 'fct_product_metrics']),
            (['rating', 'rating_count'], 'range', ['stg_products', 'fct_product_metrics']),
            (['actual_price_inr', 'actual_price_usd', 'discounted_price_inr', 'discounted_price_usd'],
                'not_null', ['stg_products', 'fct_product_metrics']),
            (['actual_price_inr', 'actual_price_usd', 'discounted_price_inr', 'discounted_price_usd'],
                'expression', ['stg_products', 'fct_product_metrics'])
        ) AS declared(columns, rule, tables)
    )
)
SELECT table_name, column_name, rule, count(broken) AS failures, count(broken) = 0 AS passed
FROM rules LEFT JOIN violations USING (column_name, rule)
GROUP BY ALL
