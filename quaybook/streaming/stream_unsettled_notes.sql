SELECT *
FROM (
    SELECT document_id, vessel_id, receiver_id, landing_day, min(received_at) AS noted_at
    FROM ledger
    WHERE code = 1 AND vessel_id IS NOT NULL AND receiver_id IS NOT NULL AND landing_day IS NOT NULL
    GROUP BY ALL
) note
WHERE noted_at + INTERVAL 14 DAYS < (SELECT max(received_at) FROM landing_lines)
    AND NOT EXISTS (
        FROM ledger sale
        WHERE sale.code = 0 AND sale.vessel_id = note.vessel_id
            AND sale.receiver_id = note.receiver_id AND sale.landing_day = note.landing_day
            AND sale.received_at <= note.noted_at + INTERVAL 14 DAYS
    )
