-- uses: reconcile_tolerance
SELECT source_system, concat_key, diff_charges, diff_payments, diff_adjustments,
       pct_charges, pct_payments, pct_adjustments
FROM reconcile_tolerance
