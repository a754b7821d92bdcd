-- uses: practitioner_totals
WITH monthly AS (
    SELECT practitioner, period,
           (charges - coalesce(sum(ledger_charges), 0))::DECIMAL(29, 4) AS diff_charges,
           (payments - coalesce(sum(ledger_payments), 0))::DECIMAL(29, 4) AS diff_payments,
           (adjustments - coalesce(sum(ledger_adjustments), 0))::DECIMAL(29, 4) AS diff_adjustments
    FROM practitioner_totals LEFT JOIN ledger_entries ON matchkey = practitioner || '_' || period
    GROUP BY practitioner, period, charges, payments, adjustments
)
SELECT *,
       sum(diff_charges) OVER so_far::DECIMAL(29, 4) AS ytd_diff_charges,
       sum(diff_payments) OVER so_far::DECIMAL(29, 4) AS ytd_diff_payments,
       sum(diff_adjustments) OVER so_far::DECIMAL(29, 4) AS ytd_diff_adjustments,
       if(ytd_diff_charges = 0 AND ytd_diff_payments = 0 AND ytd_diff_adjustments = 0,
          'Match', 'Mismatch') AS match_status
FROM monthly
WINDOW so_far AS (PARTITION BY practitioner, period[:4] ORDER BY period)
