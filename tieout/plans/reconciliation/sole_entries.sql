-- The ledger entries whose key occurs once.
SELECT * FROM ledger_entries QUALIFY count(*) OVER (PARTITION BY matchkey) = 1
