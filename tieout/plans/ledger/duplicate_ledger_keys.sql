SELECT matchkey,
       count(*) AS entries,
       count(DISTINCT [ledger_charges, ledger_payments, ledger_adjustments]) AS versions,
       if(versions = 1, 'repeated', 'conflicting') AS kind,
       max(ledger_charges)::DECIMAL(28, 4) - min(ledger_charges) AS spread_charges,
       max(ledger_payments)::DECIMAL(28, 4) - min(ledger_payments) AS spread_payments,
       max(ledger_adjustments)::DECIMAL(28, 4) - min(ledger_adjustments) AS spread_adjustments
FROM ledger_entries
WHERE matchkey IS NOT NULL
GROUP BY matchkey
HAVING count(*) > 1
