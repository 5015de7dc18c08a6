SELECT product_id, count(*) AS record_count FROM raw_listings GROUP BY product_id HAVING count(product_id) > 1
