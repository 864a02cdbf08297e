WITH loads AS (
    SELECT extract_year AS loaded, lead(extract_year) OVER (ORDER BY extract_year) AS next_loaded
    FROM (SELECT DISTINCT extract_year FROM landing_lines)
),
states AS (
    SELECT loaded, next_loaded, year, month, sum(weight) AS weight, sum(value) AS value,
        count(*) AS lines
    FROM (
        FROM loads JOIN ledger ON extract_year <= loaded
        QUALIFY row_number() OVER (
            PARTITION BY loaded, document_id, line_no ORDER BY version_no DESC, received_at DESC
        ) = 1
    )
    WHERE is_sale
    GROUP BY ALL
)
SELECT coalesce(a.loaded, b.next_loaded) AS extract_year,
    coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
    CASE WHEN b.lines IS NULL THEN 'insert' WHEN a.lines IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    coalesce(a.weight, 0)::DOUBLE AS rundvekt_tonn,
    coalesce(a.value, 0)::DOUBLE AS forstehandsverdi_nok, coalesce(a.lines, 0) AS rows
FROM states a
FULL JOIN states b ON a.loaded = b.next_loaded AND a.year = b.year AND a.month = b.month
WHERE extract_year IS NOT NULL
    AND (a.weight, a.value, a.lines) IS DISTINCT FROM (b.weight, b.value, b.lines)
