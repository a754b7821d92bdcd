-- uses: typed_lines
SELECT source_system, file_id, row_no, practitioner, line_date, period, charges, payments,
       adjustments, db_practice_name, practitioner || '_' || coalesce(period, 'nan') AS concat_key
FROM typed_lines
