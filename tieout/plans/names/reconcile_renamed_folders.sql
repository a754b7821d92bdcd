-- uses: typed_lines, resolve_folder_renames
WITH totals AS (
    SELECT coalesce(current_name, typed_lines.practitioner) AS practitioner, period,
           coalesce(sum(charges), 0)::DECIMAL(28, 4) AS charges,
           coalesce(sum(payments), 0)::DECIMAL(28, 4) AS payments,
           coalesce(sum(adjustments), 0)::DECIMAL(28, 4) AS adjustments,
           count(*) FILTER (current_name <> old_name) AS renamed_lines
    FROM typed_lines LEFT JOIN resolve_folder_renames ON old_name = typed_lines.practitioner
    WHERE period IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (matchkey, memo),
       CASE WHEN matchkey IS NULL THEN 'Missing'
            WHEN charges = ledger_charges AND payments = ledger_payments
                 AND adjustments = ledger_adjustments THEN 'Match'
            ELSE 'Mismatch' END AS match_status
FROM totals LEFT JOIN ledger_entries ON matchkey = practitioner || '_' || period
