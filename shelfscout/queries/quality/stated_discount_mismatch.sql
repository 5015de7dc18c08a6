WITH {{export_staged}},
gaps AS (
    SELECT *, percent_value * actual_price_inr - 100 * (actual_price_inr - discounted_price_inr) AS scaled_gap
    FROM staged WHERE product_id IS NOT NULL AND actual_price_inr > 0
)
SELECT product_id, percent_value::DOUBLE AS stated_pct,
    (10000 * (actual_price_inr - discounted_price_inr))::BIGINT / (100 * actual_price_inr)::BIGINT AS computed_pct,
    if(scaled_gap > 0, 'overstated', 'understated') AS direction
FROM gaps WHERE abs(scaled_gap) > actual_price_inr
