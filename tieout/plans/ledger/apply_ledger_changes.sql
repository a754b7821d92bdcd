-- uses: latest_changes
SELECT *, NULL::BIGINT AS change_id FROM ledger_entries ANTI JOIN latest_changes USING (matchkey)
UNION ALL
SELECT matchkey, ledger_charges, ledger_payments, ledger_adjustments, NULL, change_id
FROM latest_changes
WHERE NOT is_delete
