-- How often each file of system a holds each signature.
-- uses: typed_lines
SELECT dense_rank() OVER (ORDER BY practitioner, line_date, account_id, procedure_code, charges,
                                   payments, adjustments) AS signature, *
FROM (
    SELECT practitioner, line_date, account_id, procedure_code, charges, payments, adjustments,
           period, file_id, count(*) AS lines
    FROM typed_lines
    WHERE source_system = 'a' AND line_date IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
)
