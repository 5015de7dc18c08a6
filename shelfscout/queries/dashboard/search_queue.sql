WITH {{export_queue}}
SELECT * FROM queue WHERE contains(lower(concat_ws(' ', product_id, product_name, category, sourcing_flag)), 'édition')
