-- uses: practitioner_totals, sole_entries
WITH differences AS (
    SELECT practitioner, period,
           unnest(['charges', 'payments', 'adjustments']) AS measure,
           unnest([charges - ledger_charges, payments - ledger_payments,
                   adjustments - ledger_adjustments])::DECIMAL(29, 4) AS diff
    FROM practitioner_totals JOIN sole_entries ON matchkey = practitioner || '_' || period
)
SELECT practitioner, earlier.period, measure, later.period AS next_period, earlier.diff
FROM differences AS earlier JOIN differences AS later USING (practitioner, measure)
WHERE earlier.diff <> 0 AND later.diff = -earlier.diff
  AND (later.period || '-01')::DATE = (earlier.period || '-01')::DATE + INTERVAL 1 MONTH
