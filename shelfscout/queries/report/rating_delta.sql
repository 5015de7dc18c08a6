WITH {{export_report}}
SELECT product_id, rating, avg_rating_by_category, rating_delta FROM report
