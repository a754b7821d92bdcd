-- uses: compared_totals
SELECT source_system, concat_key, charges, payments, ledger_charges, ledger_payments, adjustments,
       ledger_adjustments, diff_charges, diff_payments, diff_adjustments,
       if(diff_charges = 0 AND diff_payments = 0 AND diff_adjustments = 0, 'Match', 'Mismatch')
           AS match_status
FROM compared_totals
WHERE matchkey IS NOT NULL
