-- Each staging rule that a single row can break, and whether this row does.
[
    {'column_name': 'product_id', 'rule': 'not_null', 'broken': product_id IS NULL},
    {'column_name': 'product_name', 'rule': 'not_null', 'broken': product_name IS NULL},
    {'column_name': 'primary_category', 'rule': 'not_null', 'broken': primary_category IS NULL},
    {'column_name': 'rating', 'rule': 'not_null', 'broken': rating IS NULL},
    {'column_name': 'rating_count', 'rule': 'not_null', 'broken': rating_count IS NULL},
    {'column_name': 'discount_percentage', 'rule': 'not_null', 'broken': discount_percentage IS NULL},
    {'column_name': 'actual_price_inr', 'rule': 'not_null', 'broken': actual_price_inr IS NULL},
    {'column_name': 'actual_price_usd', 'rule': 'not_null', 'broken': actual_price_usd IS NULL},
    {'column_name': 'discounted_price_inr', 'rule': 'not_null', 'broken': discounted_price_inr IS NULL},
    {'column_name': 'discounted_price_usd', 'rule': 'not_null', 'broken': discounted_price_usd IS NULL},
    {'column_name': 'rating', 'rule': 'range', 'broken': rating < 0 OR rating > 5},
    {'column_name': 'rating_count', 'rule': 'range', 'broken': rating_count < 0},
    {'column_name': 'discount_percentage', 'rule': 'range',
        'broken': discount_percentage < 0 OR discount_percentage > 1},
    {'column_name': 'actual_price_inr', 'rule': 'expression',
        'broken': actual_price_inr < 0 OR actual_price_inr < discounted_price_inr},
    {'column_name': 'actual_price_usd', 'rule': 'expression',
        'broken': actual_price_usd < 0 OR actual_price_usd < discounted_price_usd},
    {'column_name': 'discounted_price_inr', 'rule': 'expression',
        'broken': discounted_price_inr < 0 OR actual_price_inr < discounted_price_inr},
    {'column_name': 'discounted_price_usd', 'rule': 'expression',
        'broken': discounted_price_usd < 0 OR actual_price_usd < discounted_price_usd}
]
