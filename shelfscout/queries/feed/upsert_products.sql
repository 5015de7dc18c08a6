WITH {{before_and_after_feed}},
{{staged}},
started AS (SELECT {{staged_columns}} FROM staged WHERE scope = 'before'),
ended AS (SELECT {{staged_columns}} FROM staged WHERE scope = 'after')
SELECT *, 'unchanged' AS change_type FROM (FROM ended INTERSECT FROM started)
UNION ALL
SELECT *,
    if(EXISTS (FROM started WHERE started.product_id IS NOT DISTINCT FROM changed.product_id), 'updated', 'inserted')
FROM (FROM ended EXCEPT FROM started) AS changed
