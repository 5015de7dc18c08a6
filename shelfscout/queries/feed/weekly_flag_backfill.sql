WITH {{weekly_report}}
SELECT scope AS week_start, primary_category, business_action_flag, count(*) AS product_count FROM report GROUP BY ALL
