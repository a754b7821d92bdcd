-- uses: monthly_totals
SELECT * EXCLUDE (source_system, lines) FROM monthly_totals WHERE source_system = 'a'
