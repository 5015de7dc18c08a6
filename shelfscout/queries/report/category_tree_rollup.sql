WITH {{export_report}},
paths AS (SELECT *, string_split(coalesce(category, 'Uncategorized'), '|') AS levels FROM report),
nodes AS (SELECT *, generate_subscripts(levels, 1)::INTEGER AS depth FROM paths)
SELECT array_to_string(levels[1:depth], '|') AS category_path, depth, count(*) AS product_count,
    count(*) FILTER (business_action_flag = 'Prime Arbitrage Snipe') AS snipe_count,
    sum(r) / (count(r) * 100) AS avg_rating, sum(s) / (count(s) * 10000) AS avg_discounted_price
FROM nodes GROUP BY ALL
