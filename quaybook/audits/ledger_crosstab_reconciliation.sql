WITH sides AS (
    SELECT receiver_id, year, month, sold, stated, coalesce(sold, 0) - coalesce(stated, 0) AS gap
    FROM (
        SELECT receiver_id, year, month, sum(weight) AS sold
        FROM current_sales WHERE receiver_id IS NOT NULL GROUP BY ALL
    )
    FULL JOIN (
        SELECT receiver_id, year, month, sum(figure) AS stated FROM latest_figures GROUP BY ALL
    ) USING (receiver_id, year, month)
)
SELECT receiver_id, year, month, sold::DOUBLE AS ledger_weight, stated::DOUBLE AS crosstab_weight,
    gap::DOUBLE AS difference,
    CASE
        WHEN abs(gap) * 100 <= greatest(abs(sold), abs(stated)) THEN 'match'
        WHEN stated IS NULL THEN 'ledger_only'
        WHEN sold IS NULL THEN 'crosstab_only'
        ELSE 'differs'
    END AS status
FROM sides
