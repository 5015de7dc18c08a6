WITH {{export_report}}
SELECT grouping(report.primary_category, report.category_product_segment, report.pricing_segment)::INTEGER AS rolled_up,
    coalesce(report.primary_category, 'All') AS primary_category,
    coalesce(report.category_product_segment, 'All') AS category_product_segment,
    coalesce(report.pricing_segment, 'All') AS pricing_segment,
    count(*) AS product_count, sum(rating_count)::BIGINT AS total_rating_count,
    sum(arbitrage_spread)::DECIMAL(24,4) AS total_spread
FROM report
GROUP BY CUBE (report.primary_category, report.category_product_segment, report.pricing_segment)
HAVING count(*) > 0
