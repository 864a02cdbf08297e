WITH months AS (
    SELECT species_code, year, month, sum(weight)::DOUBLE AS quantity, sum(value)::DOUBLE AS value
    FROM sales
    WHERE weight > 0 AND value > 0
    GROUP BY ALL
)
SELECT later.year, month, count(*) AS basket_species,
    sum(later.value) / sum(earlier.value) AS value_index,
    sum(later.value / later.quantity * earlier.quantity) / sum(earlier.value) AS price_index,
    value_index / price_index AS volume_index
FROM months later JOIN months earlier USING (species_code, month)
WHERE later.year = earlier.year + 1
GROUP BY later.year, month
