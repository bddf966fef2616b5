WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_windows AS (
    SELECT id AS item_id, width,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0)
),
placed AS (
    SELECT id AS doc_id, place,
        list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, array_to_string(ahead[1 : width], ' ') AS phrase
        FROM placed, (SELECT DISTINCT width FROM item_windows))
    JOIN item_windows USING (width, phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found ON id = found.doc_id WHERE NOT is_item
