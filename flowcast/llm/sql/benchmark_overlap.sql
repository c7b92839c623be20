WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id)
), windows AS (
    SELECT id AS item_id, words[start : start + 9] AS words
    FROM (SELECT id, words, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start FROM texts WHERE is_item)
    WHERE len(words) > 0
), runs AS (
    SELECT id AS doc_id, start,
        list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + len(words))) AS position
    FROM (SELECT doc_id, start, words[1 : size] AS words FROM runs, (SELECT DISTINCT len(words) AS size FROM windows))
    JOIN windows USING (words)
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals ON id = totals.doc_id
WHERE NOT is_item
