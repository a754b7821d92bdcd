-- uses: line_cells
SELECT source_system, file_id, row_no, date_cell, replace(date_cell, '_', '-') AS cleaned
FROM line_cells
WHERE source_system IN ('c', 'd')
