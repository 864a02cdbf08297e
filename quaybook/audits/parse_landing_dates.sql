SELECT landingsdato, count(*) AS occurrences, landed_at, year, month
FROM ledger
GROUP BY ALL
