WITH {{weekly_report}},
moves AS (
    SELECT scope AS week_start, business_action_flag AS new_flag,
        CASE WHEN lag(scope) OVER weeks = scope - 7 THEN lag(business_action_flag) OVER weeks END AS old_flag
    FROM report WINDOW weeks AS (PARTITION BY product_id ORDER BY scope)
)
SELECT week_start, old_flag, new_flag, count(*) AS product_count FROM moves GROUP BY ALL
