SELECT file_id, row_no, date_post, amount_charge, payments, amount_adjust, practitioner_name
FROM export_a
