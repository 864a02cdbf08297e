SELECT DISTINCT document_id, line_no, version_no, dokumenttype, landingsdato, rundvekt,
    forstehandsverdi
FROM landing_lines
