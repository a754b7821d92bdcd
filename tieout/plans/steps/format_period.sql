-- uses: typed_lines
SELECT source_system, file_id, row_no, period AS iso_period,
       strftime(line_date, '%B_%Y') AS named_period
FROM typed_lines
