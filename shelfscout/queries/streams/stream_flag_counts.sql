WITH {{listed}},
staged AS (SELECT * FROM listed),
{{products}},
{{report}}
SELECT primary_category, business_action_flag, count(*) AS product_count, avg_discounted_price_by_category
FROM report GROUP BY ALL
