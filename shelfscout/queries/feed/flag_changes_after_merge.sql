WITH {{before_and_after_feed}},
{{staged}},
{{products}},
{{report}}
SELECT later.product_id, later.primary_category, earlier.business_action_flag AS old_flag,
    later.business_action_flag AS new_flag,
    CASE WHEN earlier.product_id IS NULL THEN 'new'
        WHEN later.primary_category <> earlier.primary_category OR later.r <> earlier.r OR later.n <> earlier.n
            OR later.s IS DISTINCT FROM earlier.s THEN 'own_values'
        ELSE 'benchmarks' END AS cause
FROM report AS later LEFT JOIN report AS earlier ON earlier.product_id = later.product_id AND earlier.scope = 'before'
WHERE later.scope = 'after' AND old_flag IS DISTINCT FROM new_flag
