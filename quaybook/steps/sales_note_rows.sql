SELECT document_id, line_no, version_no, dokumenttype AS code_text FROM ledger WHERE code = 0
