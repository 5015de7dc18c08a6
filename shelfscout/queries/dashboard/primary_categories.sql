WITH {{export_report}}
SELECT primary_category, row_number() OVER (ORDER BY primary_category) AS sort_position
FROM report GROUP BY primary_category
