SELECT sheet_id, row_no, month_name, month
FROM crosstab_rows JOIN readings ON text = month_name
WHERE month IS NOT NULL
