-- uses: practitioner_totals, latest_changes
SELECT coalesce(matchkey, practitioner || '_' || period) AS concat_key, charges, payments,
       adjustments, change_id, ledger_charges, ledger_payments, ledger_adjustments,
       CASE WHEN matchkey IS NULL THEN 'Source_only'
            WHEN period IS NULL THEN 'Ledger_only'
            WHEN charges = ledger_charges AND payments = ledger_payments
                 AND adjustments = ledger_adjustments THEN 'Match'
            ELSE 'Mismatch' END AS match_status
FROM practitioner_totals
FULL JOIN (FROM latest_changes WHERE NOT is_delete) ON matchkey = practitioner || '_' || period
