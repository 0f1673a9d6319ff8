WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME
          SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
),
sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT doc_id, item_id, is_item, size,
           unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM texts
    JOIN sizes ON NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.size)) AS word
          FROM windows AS own
          JOIN windows AS item ON own.passage = item.passage AND item.is_item AND NOT own.is_item)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
