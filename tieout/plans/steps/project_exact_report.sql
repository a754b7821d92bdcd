-- uses: reconcile_exact
SELECT * EXCLUDE (source_system) FROM reconcile_exact
