-- uses: practitioner_totals, convert_ledger_keys
WITH books AS (
    SELECT matchkey, count(*) AS entries,
           [sum(ledger_charges), sum(ledger_payments), sum(ledger_adjustments)] AS amounts
    FROM ledger_entries
    GROUP BY matchkey
), sides AS (
    SELECT coalesce(totals.period, keys.period, 'unknown') AS period,
           totals.period IS NOT NULL AS has_lines,
           books.entries,
           unnest(['charges', 'payments', 'adjustments']) AS measure,
           coalesce(unnest([charges, payments, adjustments]), 0) AS ours,
           coalesce(unnest(amounts), 0) AS theirs
    FROM practitioner_totals AS totals
    FULL JOIN books ON books.matchkey = totals.practitioner || '_' || totals.period
    LEFT JOIN convert_ledger_keys AS keys ON keys.matchkey = books.matchkey
)
SELECT period, measure,
       sum(ours)::DECIMAL(29, 4) AS exported,
       sum(if(entries IS NULL, ours, 0))::DECIMAL(29, 4) AS not_booked,
       sum(if(has_lines AND entries > 1, theirs - ours, 0))::DECIMAL(29, 4) AS repeated_keys,
       sum(if(has_lines AND entries = 1, theirs - ours, 0))::DECIMAL(29, 4) AS differences,
       sum(if(has_lines, 0, theirs))::DECIMAL(29, 4) AS not_exported,
       (exported - not_booked + repeated_keys + differences + not_exported)::DECIMAL(29, 4) AS booked
FROM sides
GROUP BY period, measure
