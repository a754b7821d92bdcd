-- The monthly totals with all systems together.
-- uses: monthly_totals
SELECT practitioner, period,
       string_agg(source_system, ',' ORDER BY source_system) AS systems,
       sum(charges)::DECIMAL(28, 4) AS charges,
       sum(payments)::DECIMAL(28, 4) AS payments,
       sum(adjustments)::DECIMAL(28, 4) AS adjustments
FROM monthly_totals
GROUP BY ALL
