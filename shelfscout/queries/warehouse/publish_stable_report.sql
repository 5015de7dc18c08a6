WITH {{records}},
runs(run, landed_before) AS (VALUES (1, '2025-02-03'::TIMESTAMP), (2, '2025-03-03'::TIMESTAMP), (3, NULL)),
listings AS (
    SELECT run AS scope, records.*
    FROM records JOIN listing_files USING (env, file_id)
    JOIN runs ON landed_before IS NULL OR epoch_us(landed_at) < epoch_us(landed_before)
    WHERE env = 'prod'
),
{{staged}},
{{violations}},
{{products}},
{{report}},
retained AS (SELECT run FROM runs WHERE run NOT IN (SELECT scope FROM violations) ORDER BY run DESC LIMIT 2)
SELECT scope AS run_number, product_id, scope = (SELECT max(run) FROM retained) AS is_current,
    primary_category, discounted_price, business_action_flag
FROM report WHERE scope IN (SELECT run FROM retained)
