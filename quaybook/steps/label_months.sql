SELECT month_name, count(*) AS rows, month
FROM crosstab_rows JOIN readings ON text IS NOT DISTINCT FROM month_name
GROUP BY ALL
