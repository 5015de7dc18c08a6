WITH {{export_report}}
SELECT business_action_flag, row_number() OVER (ORDER BY business_action_flag) AS sort_position
FROM report GROUP BY business_action_flag
