SELECT sheet_id, row_no, month_name, lower(stripped) AS label
FROM crosstab_rows JOIN readings ON text IS NOT DISTINCT FROM month_name
