WITH {{export_report}},
counts AS (
    SELECT view_id, business_action_flag, count(*) AS product_count, sum(count(*)) OVER (PARTITION BY view_id) AS kept
    FROM dashboard_views JOIN report ON primary_category LIKE category_filter AND business_action_flag LIKE flag_filter
    GROUP BY view_id, business_action_flag
)
SELECT view_id, business_action_flag, product_count, ((20000 * product_count + kept) // (2 * kept)) / 100 AS share_pct
FROM counts
