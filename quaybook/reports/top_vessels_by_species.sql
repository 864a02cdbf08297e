WITH vessels AS (
    SELECT species_code, year, vessel_id, sum(weight) AS weight, sum(value) AS value
    FROM sales
    WHERE species_code IS NOT NULL AND vessel_id IS NOT NULL
    GROUP BY ALL
)
SELECT species_code, year,
    (row_number() OVER (season ORDER BY weight DESC, vessel_id))::INT AS place,
    vessel_id, weight::DOUBLE AS rundvekt_tonn, value::DOUBLE AS forstehandsverdi_nok,
    CASE WHEN sum(weight) OVER season > 0
        THEN weight::DOUBLE / (sum(weight) OVER season)::DOUBLE END AS share
FROM vessels
WINDOW season AS (PARTITION BY species_code, year)
QUALIFY place <= 10
