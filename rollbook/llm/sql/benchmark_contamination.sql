-- Every window of the benchmark against every position of every document, without fingerprints.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded JOIN widths ON kind = 'document' OR width = least(len(words), 13)
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.first, document.first + item.width)) AS word
    FROM runs document JOIN runs item USING (run)
    WHERE document.kind = 'document' AND item.kind = 'item'
), counted AS (
    SELECT id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS item_ids FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN counted USING (id)
WHERE kind = 'document'
