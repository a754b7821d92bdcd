-- uses: practitioner_totals
SELECT practitioner_totals.*, ledger_charges, ledger_payments, ledger_adjustments,
       (charges - ledger_charges)::DECIMAL(29, 4) AS diff_charges,
       (payments - ledger_payments)::DECIMAL(29, 4) AS diff_payments,
       (adjustments - ledger_adjustments)::DECIMAL(29, 4) AS diff_adjustments,
       CASE WHEN matchkey IS NULL THEN 'Missing'
            WHEN diff_charges = 0 AND diff_payments = 0 AND diff_adjustments = 0 THEN 'Match'
            ELSE 'Mismatch' END AS match_status
FROM practitioner_totals LEFT JOIN ledger_entries ON matchkey = practitioner || '_' || period
WHERE contains(systems, ',')
