WITH {{export_report}}
SELECT sub_category, business_action_flag, count(*) AS product_count,
    sum(arbitrage_spread)::DECIMAL(24,4) AS total_spread
FROM report WHERE primary_category = 'Kids''Corner' AND rating >= 4.0
GROUP BY ALL
