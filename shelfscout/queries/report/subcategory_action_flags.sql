WITH {{export_report}},
among_peers AS (SELECT *, {{sums}} FROM whole WINDOW peers AS (PARTITION BY primary_category, sub_category)),
second_opinion AS (
    SELECT product_id, known_r AS peer_count, sum_s / (known_s * 10000) AS peer_avg_discounted_price,
        {{flag}} AS subcategory_flag
    FROM among_peers
)
SELECT product_id, primary_category, sub_category, peer_count, peer_avg_discounted_price, subcategory_flag,
    business_action_flag
FROM report JOIN second_opinion USING (product_id)
