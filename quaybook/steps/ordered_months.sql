SELECT * FROM monthly ORDER BY year, month
