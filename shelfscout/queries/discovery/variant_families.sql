WITH RECURSIVE traits AS (
    SELECT product_id, 'name' AS kind, trim(regexp_replace(lower(product_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS trait
    FROM raw_listings
    UNION SELECT product_id, 'picture', img_link FROM raw_listings
),
links AS (
    SELECT DISTINCT a.product_id AS here, b.product_id AS there
    FROM traits AS a JOIN traits AS b USING (kind, trait)
    WHERE trait <> '' AND a.product_id <> b.product_id
),
reached AS (
    SELECT DISTINCT product_id, product_id AS relative FROM raw_listings WHERE product_id IS NOT NULL
    UNION SELECT product_id, there FROM reached JOIN links ON here = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY product_id
