WITH {{export_staged}},
{{violations}}
SELECT product_id, column_name,
    CASE column_name WHEN 'rating' THEN rating::DOUBLE WHEN 'rating_count' THEN rating_count
        ELSE discount_percentage END AS bad_value
FROM violations WHERE rule = 'range'
