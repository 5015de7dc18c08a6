WITH {{records}},
weeks AS (
    SELECT env, file_id, date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS week_start
    FROM listing_files WHERE env IN ('dev', 'prod')
),
listings AS (SELECT env || week_start AS scope, * FROM records JOIN weeks USING (env, file_id)),
{{staged}},
pairs AS (
    SELECT env, week_start AS newer, lag(week_start) OVER (PARTITION BY env ORDER BY week_start) AS older
    FROM (SELECT DISTINCT env, week_start FROM weeks) QUALIFY older IS NOT NULL
),
measured AS (
    SELECT env, newer, primary_category, week_start = newer AS is_newer,
        unnest(['rating', 'rating_count', 'actual_price_usd', 'discounted_price_usd']) AS measure,
        unnest([rating, rating_count, actual_price_usd, discounted_price_usd]::DECIMAL(18,4)[]) AS value
    FROM staged JOIN pairs USING (env) WHERE product_id IS NOT NULL AND week_start IN (newer, older)
),
shares AS (
    SELECT *, count(value) FILTER (is_newer) OVER whole AS n, count(value) FILTER (NOT is_newer) OVER whole AS m,
        count(value) FILTER (is_newer) OVER so_far / nullif(n, 0)
            - count(value) FILTER (NOT is_newer) OVER so_far / nullif(m, 0) AS gap
    FROM measured
    WINDOW whole AS (PARTITION BY env, newer, primary_category, measure),
        so_far AS (PARTITION BY env, newer, primary_category, measure ORDER BY value)
)
SELECT env, newer AS week_start, primary_category, measure, n AS value_count, m AS previous_count,
    max(abs(gap)) AS distance, distance > 1.63 * sqrt(1 / nullif(n, 0) + 1 / nullif(m, 0)) AS drifted
FROM shares GROUP BY env, newer, primary_category, measure, n, m
