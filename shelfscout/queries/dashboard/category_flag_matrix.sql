WITH {{export_report}}
SELECT primary_category,
    count(*) FILTER (business_action_flag = 'Prime Arbitrage Snipe') AS snipes,
    count(*) FILTER (business_action_flag = 'Potential Hidden Gem') AS gems,
    count(*) FILTER (business_action_flag = 'High-Churn Trap') AS traps,
    count(*) FILTER (business_action_flag = 'Liquidating / Low Demand') AS liquidating,
    count(*) FILTER (business_action_flag = 'Average Product') AS average_products
FROM report GROUP BY primary_category
