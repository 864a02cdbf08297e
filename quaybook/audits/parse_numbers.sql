SELECT source, raw_text, count(*) AS occurrences,
    strict::DOUBLE AS strict_value, tolerant::DOUBLE AS tolerant_value
FROM (
    SELECT 'weight' AS source, rundvekt AS raw_text FROM landing_lines
    UNION ALL SELECT 'value', forstehandsverdi FROM landing_lines
    UNION ALL SELECT 'crosstab', cell FROM cells
)
JOIN readings ON text IS NOT DISTINCT FROM raw_text
GROUP BY ALL
