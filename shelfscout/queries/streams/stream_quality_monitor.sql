WITH {{feed}},
{{parsed}},
checked AS (SELECT snapshot_id, received_at, unnest({{row_checks}}, recursive := true) FROM parsed)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(DISTINCT snapshot_id) AS snapshot_count,
    count(DISTINCT snapshot_id) FILTER (broken AND rule = 'not_null') AS not_null_failures,
    count(DISTINCT snapshot_id) FILTER (broken AND rule = 'range') AS range_failures,
    count(DISTINCT snapshot_id) FILTER (broken AND rule = 'expression') AS expression_failures,
    count(DISTINCT snapshot_id) FILTER (broken) AS quarantined_count
FROM checked GROUP BY ALL
