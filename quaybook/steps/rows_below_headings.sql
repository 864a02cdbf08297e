SELECT sheet_id, row_no, month_name
FROM crosstab_rows
WHERE month_name IS NULL OR month_name NOT ILIKE '%måned%'
