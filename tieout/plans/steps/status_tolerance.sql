-- uses: reconcile_tolerance
SELECT source_system, concat_key, pct_charges, pct_payments, pct_adjustments, match_status
FROM reconcile_tolerance
