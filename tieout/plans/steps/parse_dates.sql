-- uses: typed_lines
SELECT source_system, file_id, row_no, date_cell, line_date FROM typed_lines
