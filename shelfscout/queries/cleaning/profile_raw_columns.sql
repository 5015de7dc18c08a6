WITH cells AS (
    SELECT column_name, value, regexp_full_match(value, ' *[+-]?[0-9]{1,18} *') AS whole,
        regexp_full_match(value, ' *[+-]?([0-9]{1,18}|[0-9]+[.][0-9]+) *') AS number
    FROM raw_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length, count(*) FILTER (whole) AS integer_count,
    count(*) FILTER (number) AS number_count,
    CASE WHEN count(value) = 0 THEN 'string' WHEN integer_count = count(value) THEN 'bigint'
        WHEN number_count = count(value) THEN 'double' ELSE 'string' END AS inferred_type
FROM (DESCRIBE raw_listings) LEFT JOIN cells USING (column_name)
GROUP BY column_name
