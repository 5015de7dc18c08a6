WITH {{export_report}}
SELECT 'total_metrics' AS result_name, 1::BIGINT AS row_count,
    count(*) FILTER (business_action_flag <> 'Average Product') AS product_total FROM report
UNION ALL SELECT 'action_flags_by_category', count(DISTINCT (primary_category, business_action_flag)), count(*)
FROM report
UNION ALL SELECT 'primary_categories', count(DISTINCT primary_category), NULL FROM report
UNION ALL SELECT 'business_action_flags', count(DISTINCT business_action_flag), NULL FROM report
UNION ALL SELECT 'filter_products', count(*), count(*) FROM report
UNION ALL SELECT 'actionable_sourcing_queue', count(*), count(*) FROM report
UNION ALL SELECT 'business_action_flag_share', count(DISTINCT business_action_flag), count(*) FROM report
