-- From r, n and s, a product's rating, count and sale price, against the fractions sum_x / known_x.
CASE
    WHEN s * known_s <= sum_s AND r * known_r >= sum_r AND n * known_r >= sum_n THEN 'Prime Arbitrage Snipe'
    WHEN s * known_s <= sum_s AND r * known_r >= sum_r THEN 'Potential Hidden Gem'
    WHEN s * known_l > sum_l AND r * known_r < sum_r AND n * known_r > sum_n THEN 'High-Churn Trap'
    WHEN s * known_s <= sum_s AND n * known_r < sum_n THEN 'Liquidating / Low Demand'
    ELSE 'Average Product'
END
