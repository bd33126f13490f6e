WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[at_word:at_word + 12], ' ') FOR at_word IN range(1, len(words) - 11)]) AS passage
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place, true AS gone
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), judged AS (
    SELECT doc_id, count(gone) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL) AS kept
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
