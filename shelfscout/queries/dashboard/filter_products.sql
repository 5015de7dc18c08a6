WITH {{export_report}}
SELECT {{report_columns}}
FROM report WHERE starts_with(primary_category, 'Home') AND starts_with(business_action_flag, 'P')
