SELECT year, month, tolerant::DOUBLE AS rundvekt_tonn,
    0::DOUBLE AS forstehandsverdi_nok, 1::BIGINT AS rows
FROM kept_cells
WHERE tolerant IS NOT NULL
