SELECT (row_number() OVER (ORDER BY year, month))::INT AS place, *
FROM monthly
QUALIFY place <= 10
