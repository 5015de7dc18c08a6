-- The report over `products`, worked out in whole numbers. Percentages round halves away from zero.
whole AS (
    SELECT *, (rating * 100)::HUGEINT AS r, rating_count::HUGEINT AS n,
        (actual_price * 10000)::HUGEINT AS l, (discounted_price * 10000)::HUGEINT AS s
    FROM products
),
summed AS (SELECT *, {{sums}} FROM whole WINDOW peers AS (PARTITION BY scope, primary_category)),
gaps AS (
    SELECT *, r * known_r - sum_r AS rating_gap, n * known_r - sum_n AS volume_gap,
        sum_l * known_s AS mean_list, sum_l * known_s - sum_s * known_l AS mean_gap
    FROM summed
),
report AS (
    SELECT *,
        sum_r / (known_r * 100) AS avg_rating_by_category,
        sum_n / known_r AS avg_rating_count_by_category,
        sum_l / (known_l * 10000) AS avg_price_by_category,
        sum_s / (known_s * 10000) AS avg_discounted_price_by_category,
        if(rating_gap >= 0,
            if(volume_gap >= 0, 'High R / High Qty', 'High R / Low Qty'),
            if(volume_gap >= 0, 'Low R / High Qty', 'Low R / Low Qty')) AS category_product_segment,
        if(s * known_l > sum_l, 'Premium Price Product',
            if(s * known_s <= sum_s, 'Deep Discount Product', 'Average Market Value')) AS pricing_segment,
        {{flag}} AS business_action_flag,
        sign(rating_gap) * ((2 * abs(rating_gap) + known_r) // (2 * known_r)) / 100 AS rating_delta,
        sign(volume_gap * sum_n) * ((2000 * abs(volume_gap) + abs(sum_n)) // nullif(2 * abs(sum_n), 0)) / 10
            AS volume_pct_delta,
        sign((l - s) * l) * ((2000 * abs(l - s) + abs(l)) // nullif(2 * abs(l), 0)) / 10 AS item_discount_pct,
        sign(mean_gap) * sign(mean_list)
            * ((2000 * abs(mean_gap) + abs(mean_list)) // nullif(2 * abs(mean_list), 0)) / 10
            AS category_avg_discount_pct,
        actual_price - discounted_price AS arbitrage_spread
    FROM gaps
)
