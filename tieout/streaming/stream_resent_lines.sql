-- uses: typed_lines
SELECT practitioner, line_date, account_id, procedure_code, charges, payments, adjustments,
       count(DISTINCT file_id) AS files, count(*) AS lines,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM typed_lines
WHERE source_system = 'a' AND line_date IS NOT NULL AND account_id IS NOT NULL
GROUP BY ALL
HAVING files > 1
