-- uses: monthly_totals
WITH named AS (
    SELECT * EXCLUDE (lines) REPLACE (strftime((period || '-01')::DATE, '%B_%Y') AS period)
    FROM monthly_totals
)
SELECT *,
       ((row_number() OVER sheets - 1) // 1048575 + 1)::INTEGER AS workbook_no,
       ((row_number() OVER sheets - 1) % 1048575 + 2)::INTEGER AS row_no
FROM named
WINDOW sheets AS (PARTITION BY source_system ORDER BY practitioner, period)
