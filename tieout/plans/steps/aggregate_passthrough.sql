-- uses: typed_lines
SELECT period, charges, payments, adjustments, db_practice_name, practitioner
FROM typed_lines
WHERE source_system = 'e'
