-- Every window of 50 words, and the first document that has it.
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), placed AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS position, len(w) AS n FROM words
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS digest
    FROM placed
), starts AS (
    SELECT *, position + 50 <= n AND doc_id > min(doc_id) OVER (PARTITION BY digest) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (WHERE removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
