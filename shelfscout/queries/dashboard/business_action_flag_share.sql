WITH {{export_report}}
SELECT business_action_flag AS name, count(*) AS value,
    row_number() OVER (ORDER BY count(*) DESC, business_action_flag) AS sort_position
FROM report WHERE primary_category = 'Sound&Vision' GROUP BY business_action_flag
