WITH {{export_report}}
SELECT product_id, rating_count, avg_rating_count_by_category, volume_pct_delta FROM report
