SELECT document_id, line_no, version_no, landingsdato AS date_text
FROM ledger
WHERE landed_at IS NOT NULL
