-- uses: measure_cells, sole_entries
WITH cells AS (
    SELECT *,
           coalesce(sum(amount) OVER (PARTITION BY practitioner, period, measure), 0)
           - CASE measure WHEN 'charges' THEN ledger_charges WHEN 'payments' THEN ledger_payments
                          ELSE ledger_adjustments END AS difference
    FROM measure_cells JOIN sole_entries ON matchkey = practitioner || '_' || period
    WHERE source_system = 'a'
)
SELECT practitioner, period, measure, difference::DECIMAL(29, 4) AS diff,
       count(*) FILTER (amount = difference) AS candidates,
       first(file_id ORDER BY file_id, row_no) FILTER (amount = difference) AS file_id,
       first(row_no ORDER BY file_id, row_no) FILTER (amount = difference) AS row_no
FROM cells
WHERE difference <> 0
GROUP BY ALL
