-- uses: measure_cells
SELECT source_system, file_id, row_no, measure, practitioner, period, cell_text
FROM measure_cells
WHERE source_system IN ('b', 'd') AND NOT is_blank AND amount IS NULL
