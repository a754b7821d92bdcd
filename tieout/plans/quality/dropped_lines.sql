-- uses: typed_lines
SELECT source_system, file_id, row_no, practitioner, date_cell,
       CASE WHEN date_text IS NULL THEN 'blank_date'
            WHEN lower(date_text) = 'total' THEN 'footer'
            ELSE 'bad_date' END AS reason,
       charges, payments, adjustments
FROM typed_lines
WHERE line_date IS NULL
