-- uses: practitioner_totals
SELECT practitioner, period,
       coalesce(sum(charges - payments - adjustments) OVER earlier, 0)::DECIMAL(29, 4) AS opening,
       charges, payments, adjustments,
       (opening + charges - payments - adjustments)::DECIMAL(29, 4) AS closing
FROM practitioner_totals
WINDOW earlier AS (PARTITION BY practitioner ORDER BY period
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
