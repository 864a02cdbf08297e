WITH RECURSIVE links AS (
    SELECT document_id, min(replaces_id) AS replaces_id
    FROM landing_lines
    WHERE replaces_id IS NOT NULL
    GROUP BY document_id
),
walks AS (
    SELECT document_id, replaces_id AS reached, [document_id] AS passed FROM links
    UNION ALL
    SELECT w.document_id, l.replaces_id, list_append(passed, reached)
    FROM walks w JOIN links l ON l.document_id = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT document_id, reached AS original_id, len(passed)::INT AS depth
    FROM walks
    WHERE reached NOT IN (SELECT document_id FROM links)
)
SELECT document_id, original_id, depth,
    CASE
        WHEN original_id IS NULL THEN 'loop'
        WHEN original_id IN (SELECT document_id FROM landing_lines) THEN 'ok'
        ELSE 'dangling'
    END AS status,
    original_id IS NOT NULL AND row_number() OVER (
        PARTITION BY original_id ORDER BY depth DESC, document_id DESC
    ) = 1 AS in_force
FROM links LEFT JOIN ends USING (document_id)
