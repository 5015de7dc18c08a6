WITH {{export_report}}
SELECT product_id, primary_category, business_action_flag FROM report WHERE business_action_flag IS NOT NULL
