WITH once AS (SELECT DISTINCT * FROM cells),
addends AS (
    SELECT *, tolerant IS NOT NULL AND stripped IS DISTINCT FROM '.' AS is_known
    FROM once WHERE month IS NOT NULL
),
checks AS (
    SELECT sheet_id, row_no, 'totalt' AS column_name, row_total AS total, sum(tolerant) AS summed
    FROM addends
    GROUP BY ALL
    HAVING bool_and(is_known)
    UNION ALL
    SELECT sheet_id, t.row_no, 'y' || year, t.figure, sum(a.tolerant)
    FROM once t LEFT JOIN addends a USING (sheet_id, year)
    WHERE t.is_total_row
    GROUP BY ALL
    HAVING bool_and(is_known) IS NOT false
)
SELECT sheet_id, row_no, column_name, total::DOUBLE AS stated,
    coalesce(summed, 0)::DOUBLE AS computed, (total - coalesce(summed, 0))::DOUBLE AS difference
FROM checks
WHERE difference <> 0
