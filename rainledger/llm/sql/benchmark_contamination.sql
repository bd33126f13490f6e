WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, size, generate_subscripts(passages, 1) AS start, unnest(passages) AS passage
    FROM (
        SELECT *, [array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)] AS passages
        FROM (FROM items UNION ALL BY NAME FROM texts, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL)
    )
), matches AS (
    SELECT doc.doc_id, item.item_id, doc.size, doc.start, doc.start - item.start AS shift,
           doc.start - row_number() OVER (PARTITION BY doc.doc_id, item.item_id, shift ORDER BY doc.start) AS run
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids, max(length) AS longest
    FROM (SELECT *, unnest(range(start, start + size)) AS place
          FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, item_id, shift, run) + size - 1 AS length FROM matches))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
