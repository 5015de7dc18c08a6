-- Every document through every step of every order.
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, list_filter([
            if(len(words) < 100, 'A', NULL),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', NULL),
            if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)
        ], lambda letter: letter IS NOT NULL) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), steps AS (
    SELECT *, filter_order[step] AS letter, list_contains(failed, letter) AS fails,
        list_has_any(failed, string_split(filter_order[1:step - 1], '')) AS gone
    FROM judged, orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step::INTEGER AS step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (failed = [letter]) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
