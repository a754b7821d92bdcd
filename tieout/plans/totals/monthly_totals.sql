-- uses: typed_lines
SELECT source_system, practitioner, period,
       coalesce(sum(charges), 0)::DECIMAL(28, 4) AS charges,
       coalesce(sum(payments), 0)::DECIMAL(28, 4) AS payments,
       coalesce(sum(adjustments), 0)::DECIMAL(28, 4) AS adjustments,
       count(*) AS lines
FROM typed_lines
WHERE period IS NOT NULL
GROUP BY ALL
