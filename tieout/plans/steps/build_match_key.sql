-- uses: monthly_totals
SELECT source_system, practitioner, period, practitioner || '_' || period AS concat_key
FROM monthly_totals
