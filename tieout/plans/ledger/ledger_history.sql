SELECT change_id, matchkey, row_number() OVER versions::INTEGER AS version_no,
       ledger_charges, ledger_payments, ledger_adjustments, changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT DISTINCT ON (change_id) * FROM ledger_changes)
WINDOW versions AS (PARTITION BY matchkey ORDER BY changed_at, change_id)
QUALIFY NOT is_delete
