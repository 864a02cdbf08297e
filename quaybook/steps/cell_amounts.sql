SELECT sheet_id, row_no, year, month, cell, tolerant::DOUBLE AS weight FROM kept_cells
