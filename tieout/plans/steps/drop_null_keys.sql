-- uses: typed_lines
SELECT file_id, row_no, period, charges, payments, adjustments, db_practice_name, practitioner
FROM typed_lines
WHERE source_system = 'a' AND period IS NOT NULL
