WITH prices AS (
    SELECT document_id, line_no, species_code, year, value::DOUBLE / weight::DOUBLE AS unit_price
    FROM current_sales
    WHERE weight > 0 AND value > 0 AND species_code IS NOT NULL
)
SELECT *, median(unit_price) OVER season AS median_price,
    CASE WHEN unit_price / median_price > 4 + 1e-14 THEN 'high'
        WHEN median_price / unit_price > 4 + 1e-14 THEN 'low' END AS direction
FROM prices
WINDOW season AS (PARTITION BY species_code, year)
QUALIFY direction IS NOT NULL AND count(*) OVER season >= 5
