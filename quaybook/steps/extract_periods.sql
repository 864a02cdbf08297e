SELECT extract_year, year, month, count(*) AS rows
FROM ledger
WHERE landed_at IS NOT NULL
GROUP BY ALL
