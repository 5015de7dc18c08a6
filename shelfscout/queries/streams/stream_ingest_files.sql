WITH {{records}}
SELECT file_id, env, count(*) AS row_count, count(DISTINCT product_id) AS product_count FROM records GROUP BY ALL
