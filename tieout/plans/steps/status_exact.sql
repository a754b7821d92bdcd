-- uses: reconcile_exact
SELECT source_system, concat_key, diff_charges, diff_payments, diff_adjustments, match_status
FROM reconcile_exact
