SELECT document_id, line_no, version_no,
    dokumenttype AS code_text, landingsdato AS date_text, rundvekt AS weight_text
FROM landing_lines
