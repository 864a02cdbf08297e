WITH documents AS (
    SELECT document_id,
        list_sort(
            list((vessel_id, receiver_id, landing_day, species_code, weight, value))
        ) AS lines,
        sum(weight)::DOUBLE AS rundvekt_tonn
    FROM current_sales
    WHERE replaces_id IS NULL
    GROUP BY document_id
)
SELECT document_id, min(document_id) OVER (PARTITION BY lines) AS original_id,
    len(lines) AS line_count, rundvekt_tonn
FROM documents
QUALIFY document_id <> original_id
