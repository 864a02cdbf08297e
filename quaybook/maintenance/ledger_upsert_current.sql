SELECT document_id, line_no, version_no, received_at, extract_year,
    dokumenttype, landingsdato, rundvekt, forstehandsverdi
FROM ledger
WHERE is_current
