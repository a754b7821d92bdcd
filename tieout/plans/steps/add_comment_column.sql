-- uses: reconcile_tolerance
SELECT source_system, concat_key, match_status, comment FROM reconcile_tolerance
