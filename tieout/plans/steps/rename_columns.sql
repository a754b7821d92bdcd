SELECT file_id, row_no, date_post AS date_cell, amount_charge AS charges, payments,
       amount_adjust AS adjustments, practitioner_name AS db_practice_name, practitioner
FROM export_a
