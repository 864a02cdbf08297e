SELECT document_id, line_no, version_no,
    forstehandsverdi AS value_text, value_missing AS is_defaulted
FROM ledger
