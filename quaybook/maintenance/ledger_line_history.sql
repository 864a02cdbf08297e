WITH arrivals AS (
    FROM ledger
    QUALIFY row_number() OVER (
        PARTITION BY document_id, line_no, version_no ORDER BY received_at
    ) = 1
)
SELECT document_id, line_no, version_no, received_at AS valid_from,
    lead(received_at) OVER (PARTITION BY document_id, line_no ORDER BY version_no) AS valid_to,
    weight::DOUBLE AS rundvekt_tonn, value::DOUBLE AS forstehandsverdi_nok
FROM arrivals a
WHERE NOT EXISTS (
    FROM arrivals higher
    WHERE higher.document_id = a.document_id AND higher.line_no = a.line_no
        AND higher.version_no > a.version_no AND higher.received_at <= a.received_at
)
