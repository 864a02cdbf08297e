SELECT window_start, count(*) AS rows,
    count(*) FILTER (landed_at IS NULL) AS bad_dates,
    count(*) FILTER (weight IS NULL OR value IS NULL) AS bad_numbers,
    count(*) FILTER (received_at > landed_at + INTERVAL 720 HOURS) AS late_rows
FROM (SELECT *, received_at::DATE - unnest(range(28))::INT AS window_start FROM ledger)
WHERE (window_start - DATE '1970-01-01') % 7 = 0
GROUP BY ALL
