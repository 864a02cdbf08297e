WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), []) AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
        [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])]) END AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS linked_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sets
    UNION
    SELECT reached.doc_id, linked_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id,
    doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
