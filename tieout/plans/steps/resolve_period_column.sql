-- uses: typed_lines
SELECT source_system, file_id, row_no,
       if(source_system IN ('a', 'e'), 'Date Post', 'Month') AS period_column, period
FROM typed_lines
