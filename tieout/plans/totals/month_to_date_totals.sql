-- uses: typed_lines
SELECT DISTINCT source_system, practitioner, line_date,
       count(*) OVER (PARTITION BY source_system, practitioner, line_date) AS lines,
       coalesce(sum(charges) OVER so_far, 0)::DECIMAL(28, 4) AS mtd_charges,
       coalesce(sum(payments) OVER so_far, 0)::DECIMAL(28, 4) AS mtd_payments,
       coalesce(sum(adjustments) OVER so_far, 0)::DECIMAL(28, 4) AS mtd_adjustments
FROM typed_lines
WHERE source_system IN ('a', 'b', 'e') AND line_date IS NOT NULL
WINDOW so_far AS (PARTITION BY source_system, practitioner, period ORDER BY line_date)
