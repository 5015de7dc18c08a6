-- What a gated refresh of each environment comes to. Marts can't fail once staging has passed.
{{files}},
{{staged}},
{{violations}},
sizes AS (
    SELECT env,
        (SELECT count(*) FROM listings WHERE scope = environments.env) AS raw_rows,
        (SELECT count(*) FROM staged WHERE scope = environments.env) AS staged_rows,
        (SELECT count(DISTINCT (column_name, rule)) FROM violations WHERE scope = environments.env) AS failing
    FROM (VALUES ('dev'), ('prod')) AS environments(env)
),
refresh AS (
    SELECT env, 'raw_listings' AS relation_name, 'ok' AS status, raw_rows AS row_count, 0 AS failed_rules FROM sizes
    UNION ALL SELECT env, 'stg_products', if(failing > 0, 'failed', 'ok'), staged_rows, failing FROM sizes
    UNION ALL SELECT env, unnest(['dim_products', 'fct_product_metrics', 'product_quadrants']),
        if(failing > 0, 'skipped', 'ok'), if(failing > 0, NULL, staged_rows), if(failing > 0, NULL, 0) FROM sizes
)
