-- The records of each landed file: `lines` has all of them, `records` those as wide as their header.
file_lines AS (
    SELECT env, file_id, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\n])+') AS texts
    FROM listing_files WHERE env IN ('dev', 'prod')
),
lines AS (
    SELECT env, file_id, place,
        list_transform(
            regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM (SELECT env, file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS place FROM file_lines)
    WHERE line <> chr(13)
),
bodies AS (
    SELECT env, file_id, body.fields, head.fields AS header,
        row_number() OVER (PARTITION BY file_id ORDER BY body.place) AS record_number
    FROM lines AS body JOIN lines AS head USING (env, file_id) WHERE head.place = 1 AND body.place > 1
),
records AS (
    SELECT env, file_id, record_number,
        fields[list_position(header, 'product_id')] AS product_id,
        fields[list_position(header, 'product_name')] AS product_name,
        fields[list_position(header, 'category')] AS category,
        fields[list_position(header, 'actual_price')] AS actual_price,
        fields[list_position(header, 'discounted_price')] AS discounted_price,
        fields[list_position(header, 'discount_percentage')] AS discount_percentage,
        fields[list_position(header, 'rating')] AS rating,
        fields[list_position(header, 'rating_count')] AS rating_count,
        fields[list_position(header, 'about_product')] AS about_product
    FROM bodies WHERE len(fields) = len(header)
)
