WITH {{export_report}}
SELECT count_if(business_action_flag = 'High-Churn Trap')::BIGINT AS total_risky_products,
    count_if(business_action_flag = 'Prime Arbitrage Snipe')::BIGINT AS arbitrage_snipes,
    count_if(business_action_flag = 'Potential Hidden Gem')::BIGINT AS potential_gems,
    count_if(business_action_flag = 'Liquidating / Low Demand')::BIGINT AS liquidating_products
FROM report
