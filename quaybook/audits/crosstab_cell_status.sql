SELECT DISTINCT sheet_id, row_no, year, month,
    CASE
        WHEN month_name ILIKE '%måned%' THEN 'header_row'
        WHEN month IS NULL THEN 'other_row'
        WHEN is_unit THEN 'unit'
        WHEN is_missing OR stripped = '' THEN 'unreported'
        WHEN stripped = '.' THEN 'withheld'
        WHEN stripped = '-' THEN 'nil'
        WHEN tolerant IS NULL THEN 'bad'
        ELSE 'number'
    END AS status,
    CASE WHEN status IN ('number', 'nil') THEN tolerant::DOUBLE END AS rundvekt_tonn
FROM cells
