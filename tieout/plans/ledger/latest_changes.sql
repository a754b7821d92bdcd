-- The change that counts for each key.
SELECT *
FROM ledger_changes
QUALIFY row_number() OVER (PARTITION BY matchkey ORDER BY changed_at DESC, change_id DESC) = 1
