SELECT species_code, year, month, species_name, sum(weight)::DOUBLE AS rundvekt_tonn,
    sum(value)::DOUBLE AS forstehandsverdi_nok, count(*) AS rows,
    (sum(value) FILTER (weight > 0 AND value > 0))::DOUBLE
        / (sum(weight) FILTER (weight > 0 AND value > 0))::DOUBLE AS unit_price
FROM sales LEFT JOIN species USING (species_code)
GROUP BY ALL
