SELECT document_id, line_no, version_no, landingsdato AS date_text, landed_at FROM ledger
