-- uses: typed_lines
WITH closing AS (
    SELECT *, (period || '-16')::DATE + INTERVAL 1 MONTH AS closed_at
    FROM typed_lines
    WHERE period IS NOT NULL
), totals AS (
    SELECT source_system, practitioner, period, closed_at,
           coalesce(sum(charges) FILTER (received_at < closed_at), 0)::DECIMAL(28, 4) AS charges,
           coalesce(sum(payments) FILTER (received_at < closed_at), 0)::DECIMAL(28, 4) AS payments,
           coalesce(sum(adjustments) FILTER (received_at < closed_at), 0)::DECIMAL(28, 4)
               AS adjustments,
           coalesce(sum(charges) FILTER (received_at >= closed_at), 0)::DECIMAL(28, 4) AS late_charges
    FROM closing
    GROUP BY ALL
), known AS (
    SELECT ledger_changes.*
    FROM ledger_changes JOIN totals ON matchkey = practitioner || '_' || period
    WHERE changed_at < closed_at
    QUALIFY row_number() OVER (PARTITION BY matchkey ORDER BY changed_at DESC, change_id DESC) = 1
), entries AS (
    SELECT * EXCLUDE (memo) FROM ledger_entries ANTI JOIN known USING (matchkey)
    UNION ALL
    SELECT matchkey, ledger_charges, ledger_payments, ledger_adjustments FROM known WHERE NOT is_delete
)
SELECT * EXCLUDE (closed_at, matchkey),
       CASE WHEN matchkey IS NULL THEN 'Missing'
            WHEN charges = ledger_charges AND payments = ledger_payments
                 AND adjustments = ledger_adjustments THEN 'Match'
            ELSE 'Mismatch' END AS match_status
FROM totals LEFT JOIN entries ON matchkey = practitioner || '_' || period
