WITH {{export_queue}}
SELECT * FROM queue WHERE queue_position BETWEEN 21 AND 30
