WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
), worded AS (
    SELECT is_doc, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded
    WHERE NOT is_doc AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE is_doc
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + size)) AS word
    FROM runs JOIN windows USING (phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE is_doc
GROUP BY id, n_words
