WITH {{export_queue}}
SELECT * EXCLUDE (queue_position) FROM queue
