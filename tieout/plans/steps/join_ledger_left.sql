-- uses: compared_totals
SELECT * EXCLUDE (diff_charges, diff_payments, diff_adjustments, match_status) FROM compared_totals
