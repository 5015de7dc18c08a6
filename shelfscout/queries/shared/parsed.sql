-- Types the rows of `listings`, whose `scope` tells apart sets of rows that are modelled separately.
stripped AS (
    SELECT *,
        replace(replace(actual_price, '₹', ''), ',', '') AS list_text,
        replace(replace(discounted_price, '₹', ''), ',', '') AS sale_text,
        replace(discount_percentage, '%', '') AS percent_text,
        replace(rating_count, ',', '') AS count_text,
        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *' AS number
    FROM listings
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(list_text, number)
            THEN try_cast(trim(list_text) AS DECIMAL(10,2)) END AS list_value,
        CASE WHEN regexp_full_match(sale_text, number)
            THEN try_cast(trim(sale_text) AS DECIMAL(10,2)) END AS sale_value,
        CASE WHEN regexp_full_match(percent_text, number)
            THEN try_cast(trim(percent_text) AS DECIMAL(5,2)) END AS percent_value,
        CASE WHEN regexp_full_match(rating, number) THEN try_cast(trim(rating) AS DECIMAL(10,2)) END AS rating_value,
        CASE WHEN regexp_full_match(count_text, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(count_text) AS INTEGER) END AS count_value
    FROM stripped
),
parsed AS (
    SELECT * EXCLUDE (actual_price, discounted_price, discount_percentage, rating, rating_count),
        rating_count AS raw_count,
        coalesce(string_split(category, '|')[1], 'Uncategorized') AS primary_category,
        coalesce(string_split(category, '|')[2], 'None') AS sub_category,
        list_value AS actual_price_inr,
        (list_value * 0.01)::DECIMAL(13,4) AS actual_price_usd,
        sale_value AS discounted_price_inr,
        (sale_value * 0.01)::DECIMAL(13,4) AS discounted_price_usd,
        (percent_value * 100)::BIGINT / 10000 AS discount_percentage,
        coalesce(rating_value, 0)::DECIMAL(10,2) AS rating,
        coalesce(count_value, 0) AS rating_count
    FROM numbers
)
