-- uses: typed_lines
SELECT file_id, row_no, practitioner, date_cell, period,
       charges AS charge, payments AS total_payment, adjustments AS adjustment
FROM typed_lines
WHERE source_system = 'd' AND date_text IS NOT NULL
