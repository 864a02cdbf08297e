SELECT column_name, unknown_value, count(*) AS rows, count(DISTINCT document_id) AS documents,
    coalesce(sum(weight) FILTER (is_sale), 0)::DOUBLE AS rundvekt_tonn
FROM (
    SELECT 'vessel_id' AS column_name, vessel_id::VARCHAR AS unknown_value, * FROM ledger
    WHERE vessel_id NOT IN (SELECT vessel_id FROM vessel_register)
    UNION ALL
    SELECT 'receiver_id', receiver_id::VARCHAR, * FROM ledger
    WHERE receiver_id NOT IN (SELECT receiver_id FROM receivers)
    UNION ALL
    SELECT 'species_code', species_code, * FROM ledger
    WHERE species_code NOT IN (SELECT species_code FROM species)
    UNION ALL
    SELECT 'replaces_id', replaces_id::VARCHAR, * FROM ledger
    WHERE replaces_id NOT IN (SELECT document_id FROM landing_lines)
)
WHERE unknown_value IS NOT NULL
GROUP BY ALL
