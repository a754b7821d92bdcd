-- Every loaded line once per measure.
-- uses: typed_lines
SELECT source_system, file_id, row_no, practitioner, period,
       unnest(['charges', 'payments', 'adjustments']) AS measure,
       unnest([charges_cell, payments_cell, adjustments_cell]) AS cell_text,
       unnest([charges_text, payments_text, adjustments_text]) IS NULL AS is_blank,
       unnest([charges, payments, adjustments]) AS amount
FROM typed_lines
