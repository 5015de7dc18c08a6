WITH {{files}},
{{staged}},
{{violations}},
{{products}},
{{report}}
SELECT {{queue_columns}}
FROM report
WHERE scope = 'prod' AND business_action_flag LIKE 'P%' AND 'prod' NOT IN (SELECT scope FROM violations)
