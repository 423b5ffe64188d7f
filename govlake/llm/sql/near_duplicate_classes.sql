WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT number, unnest([
        array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY number) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.number AS source, b.number AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.number, b.number, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(number, origin) AS (
    SELECT number, doc_id FROM texts
    UNION SELECT target, origin FROM reached JOIN links ON number = source
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE number = texts.number) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE number = texts.number) AS component_id
FROM texts
