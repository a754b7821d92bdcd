-- uses: reconcile_exact
SELECT * FROM reconcile_exact WHERE source_system IN ('a', 'b', 'c')
