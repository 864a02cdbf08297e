SELECT vessel_id, receiver_id, landing_day, species_code,
    noted::DOUBLE AS noted_weight, sold::DOUBLE AS sold_weight,
    CASE WHEN sold IS NULL THEN 'unsold' WHEN sold = noted THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT vessel_id, receiver_id, landing_day, species_code,
        sum(weight) FILTER (code = 1) AS noted, sum(weight) FILTER (is_sale) AS sold
    FROM ledger
    WHERE is_current AND vessel_id IS NOT NULL AND receiver_id IS NOT NULL
        AND landing_day IS NOT NULL AND species_code IS NOT NULL
    GROUP BY ALL
)
WHERE noted IS NOT NULL
