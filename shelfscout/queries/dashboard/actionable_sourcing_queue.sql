WITH {{export_queue}}
SELECT * FROM queue
