-- uses: typed_lines
WITH numbered AS (
    SELECT *, (practitioner, line_date, account_id, procedure_code, charges, payments, adjustments)
                  AS signature,
           row_number() OVER (PARTITION BY signature, file_id) AS repeat_no
    FROM typed_lines
    WHERE source_system = 'a' AND period IS NOT NULL
), marked AS (
    SELECT *, account_id IS NULL OR row_number() OVER (PARTITION BY signature, repeat_no) = 1 AS kept
    FROM numbered
), totals AS (
    SELECT practitioner, period,
           count(*) FILTER (kept) AS kept_lines,
           count(*) FILTER (NOT kept) AS removed_lines,
           coalesce(sum(charges) FILTER (kept), 0)::DECIMAL(28, 4) AS charges,
           coalesce(sum(payments) FILTER (kept), 0)::DECIMAL(28, 4) AS payments,
           coalesce(sum(adjustments) FILTER (kept), 0)::DECIMAL(28, 4) AS adjustments
    FROM marked
    GROUP BY ALL
)
SELECT totals.*,
       (charges - ledger_charges)::DECIMAL(29, 4) AS diff_charges,
       (payments - ledger_payments)::DECIMAL(29, 4) AS diff_payments,
       (adjustments - ledger_adjustments)::DECIMAL(29, 4) AS diff_adjustments,
       CASE WHEN matchkey IS NULL THEN 'Missing'
            WHEN diff_charges = 0 AND diff_payments = 0 AND diff_adjustments = 0 THEN 'Match'
            ELSE 'Mismatch' END AS match_status
FROM totals LEFT JOIN ledger_entries ON matchkey = practitioner || '_' || period
