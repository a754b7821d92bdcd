-- uses: reconcile_tolerance
SELECT concat_key, charges, payments, adjustments, ledger_charges, ledger_payments,
       ledger_adjustments, memo, diff_charges, diff_payments, diff_adjustments, match_status, comment
FROM reconcile_tolerance
WHERE source_system IN ('a', 'b', 'c')
