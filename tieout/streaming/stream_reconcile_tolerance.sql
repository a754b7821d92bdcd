-- uses: compared_totals
SELECT source_system, practitioner, period, charges, payments, adjustments, matchkey,
       diff_charges, diff_payments, diff_adjustments, match_status
FROM compared_totals
