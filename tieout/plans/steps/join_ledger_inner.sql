-- uses: join_ledger_left
SELECT * FROM join_ledger_left WHERE matchkey IS NOT NULL
