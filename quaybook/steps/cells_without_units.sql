SELECT sheet_id, row_no, month_name, year, cell FROM cells WHERE NOT is_unit
