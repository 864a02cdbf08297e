SELECT document_id, line_no, version_no, extract_year, landed_at, year, month,
    weight::DOUBLE AS rundvekt_tonn, value::DOUBLE AS forstehandsverdi_nok, value_missing,
    vessel_id, receiver_id, species_code
FROM sales
