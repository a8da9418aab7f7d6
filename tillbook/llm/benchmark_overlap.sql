-- Every window of every item tried at every word of every document.
WITH texts AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
places AS (
    SELECT
        doc_id,
        item_id,
        len(words) AS n_words,
        unnest(range(len(words))) AS start,
        unnest([words[place + 1 : place + 10] FOR place IN range(len(words))]) AS ahead
    FROM texts
),
hits AS (
    SELECT
        doc.doc_id,
        item.item_id::VARCHAR AS item,
        doc.start + unnest(range(len(item.ahead))) AS place
    FROM (FROM places WHERE item_id IS NOT NULL AND len(ahead) = least(n_words, 10)) AS item
    JOIN (FROM places WHERE doc_id IS NOT NULL) AS doc
        ON doc.ahead[1] = item.ahead[1] AND doc.ahead[: len(item.ahead)] = item.ahead
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
