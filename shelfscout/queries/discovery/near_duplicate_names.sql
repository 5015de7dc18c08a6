WITH {{export_staged}},
titles AS (
    SELECT product_id,
        list_distinct([lower(word) FOR word IN regexp_extract_all(product_name, '[A-Za-z0-9]+')]) AS words
    FROM staged WHERE product_id IS NOT NULL
),
words AS (SELECT product_id, len(words) AS size, unnest(words) AS word FROM titles)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words AS a JOIN words AS b ON a.word = b.word AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
