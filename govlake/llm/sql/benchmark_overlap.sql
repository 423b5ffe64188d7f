WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id, least(len(words), 10) AS width, unnest([
        array_to_string(words[place:place + 9], ' ') FOR place IN range(1, greatest(len(words) - 8, 2))
    ]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT number, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[place:place + width - 1], ' ')
        FOR place IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(CAST(id AS VARCHAR)))) AS items
    FROM (
        SELECT number, id, unnest(range(start, start + width)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.number IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.number = hits.number
WHERE NOT is_item
