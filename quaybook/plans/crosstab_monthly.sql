SELECT sheet_id, year, month, tolerant::DOUBLE AS rundvekt_tonn,
    0::DOUBLE AS forstehandsverdi_nok, 1::BIGINT AS rows
FROM kept_cells
WHERE sheet_id NOT IN (SELECT sheet_id FROM kept_cells WHERE tolerant IS NULL)
