-- The cells of every loaded line as text, with each cell trimmed and blank ones null in *_text.
WITH cells (source_system, file_id, row_no, practitioner, received_at, date_cell, charges_cell,
            payments_cell, adjustments_cell, db_practice_name, account_id, procedure_code,
            month_cell) AS (
    SELECT 'a', file_id, row_no, practitioner, received_at, date_post, amount_charge::VARCHAR,
           payments::VARCHAR, amount_adjust::VARCHAR, practitioner_name, account_id, procedure_code,
           month_text
    FROM export_a
    UNION ALL
    SELECT 'b', file_id, row_no, practitioner, received_at, transaction_date, charges, payments,
           adjustments, practitioner_name, account_id, procedure_code, NULL
    FROM export_b
    UNION ALL
    SELECT 'c', file_id, row_no, practitioner, received_at, month_text, billed_charge::VARCHAR,
           payment::VARCHAR, contractual_adjustment::VARCHAR, practitioner_name, NULL,
           procedure_code, NULL
    FROM export_c
    UNION ALL
    SELECT 'd', file_id, row_no, practitioner, received_at, ledger_date_by_month, charge,
           total_payment, adjustment, NULL, NULL, NULL, NULL
    FROM export_d
    UNION ALL
    SELECT 'e', file_id, row_no, practitioner, received_at, postingdate, charges::VARCHAR,
           amount1::VARCHAR, amount::VARCHAR, practicename, NULL, NULL, NULL
    FROM export_e
)
SELECT *,
       nullif(regexp_replace(COLUMNS('(.*)_cell'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
           AS '\1_text'
FROM cells
