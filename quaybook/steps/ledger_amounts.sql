SELECT document_id, line_no, version_no, rundvekt AS weight_text, forstehandsverdi AS value_text,
    weight::DOUBLE AS weight, value::DOUBLE AS value
FROM ledger
