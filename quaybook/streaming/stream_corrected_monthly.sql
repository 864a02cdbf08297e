SELECT species_code, year, month, sum(weight)::DOUBLE AS rundvekt_tonn,
    sum(value)::DOUBLE AS forstehandsverdi_nok, count(*) AS rows
FROM current_sales
GROUP BY ALL
