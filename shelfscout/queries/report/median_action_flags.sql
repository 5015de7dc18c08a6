WITH {{export_report}},
-- A median is half of a whole number, which a double holds exactly.
medians AS (
    SELECT primary_category, 1 AS known_r, 1 AS known_l, 1 AS known_s, median(r::DOUBLE) AS sum_r,
        median(n::DOUBLE) AS sum_n, median(l::DOUBLE) AS sum_l, median(s::DOUBLE) AS sum_s
    FROM whole GROUP BY primary_category
),
second_opinion AS (
    SELECT product_id, sum_n AS median_rating_count, sum_s / 10000 AS median_discounted_price,
        {{flag}} AS median_flag
    FROM whole JOIN medians USING (primary_category)
)
SELECT product_id, primary_category, median_rating_count, median_discounted_price, median_flag, business_action_flag
FROM report JOIN second_opinion USING (product_id)
