WITH {{export_report}}
SELECT primary_category,
    (row_number() OVER (PARTITION BY primary_category ORDER BY arbitrage_spread DESC, product_id))::INTEGER
        AS category_rank,
    product_id, business_action_flag, arbitrage_spread
FROM report
WHERE business_action_flag IN ('Prime Arbitrage Snipe', 'Potential Hidden Gem') AND arbitrage_spread > 0
QUALIFY category_rank <= 10
