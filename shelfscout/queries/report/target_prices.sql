WITH {{export_report}},
targets AS (
    SELECT *, (sum_s - s) // (known_s - 1) AS target FROM report WHERE rating_gap >= 0 AND s * known_s > sum_s
)
SELECT product_id, primary_category, discounted_price, (target * 0.0001)::DECIMAL(13,4) AS target_price,
    ((2000 * (s - target) + s) // (2 * s)) / 10 AS needed_cut_pct,
    if(volume_gap >= 0, 'Prime Arbitrage Snipe', 'Potential Hidden Gem') AS flag_at_target
FROM targets WHERE target > 0
