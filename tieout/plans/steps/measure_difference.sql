-- uses: compared_totals
SELECT source_system, concat_key, diff_charges, diff_payments, diff_adjustments FROM compared_totals
