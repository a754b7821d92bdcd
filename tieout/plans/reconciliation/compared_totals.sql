-- Each monthly total beside each of its ledger entries, and whether it is off by over 25 percent.
-- uses: monthly_totals
SELECT monthly_totals.* EXCLUDE (lines),
       practitioner || '_' || period AS concat_key,
       ledger_entries.*,
       (charges - ledger_charges)::DECIMAL(29, 4) AS diff_charges,
       (payments - ledger_payments)::DECIMAL(29, 4) AS diff_payments,
       (adjustments - ledger_adjustments)::DECIMAL(29, 4) AS diff_adjustments,
       if((charges >= 0 AND 4 * abs(diff_charges) > charges)
          OR (payments >= 0 AND 4 * abs(diff_payments) > payments)
          OR (adjustments >= 0 AND 4 * abs(diff_adjustments) > adjustments),
          'Mismatch', 'Match') AS match_status
FROM monthly_totals LEFT JOIN ledger_entries ON matchkey = practitioner || '_' || period
