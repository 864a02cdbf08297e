SELECT document_id, line_no, version_no, landed_at, year, month
FROM ledger
WHERE landed_at IS NOT NULL
