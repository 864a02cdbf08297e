WITH classed AS (
    SELECT *, version_no < max(version_no) OVER (PARTITION BY document_id, line_no) AS is_outdated
    FROM ledger
)
SELECT year, month,
    count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (NOT is_current AND NOT is_outdated) AS repeat_rows,
    count(*) FILTER (is_outdated) AS outdated_rows,
    coalesce(sum(weight) FILTER (is_current), 0)::DOUBLE AS current_weight,
    coalesce(sum(weight) FILTER (NOT is_current AND NOT is_outdated), 0)::DOUBLE AS repeat_weight,
    coalesce(sum(weight) FILTER (is_outdated), 0)::DOUBLE AS outdated_weight
FROM classed
WHERE is_sale
GROUP BY ALL
