-- uses: compared_totals
WITH gaps AS (
    SELECT period, source_system, practitioner,
           max(coalesce(abs(diff_charges), 0) + coalesce(abs(diff_payments), 0)
               + coalesce(abs(diff_adjustments), 0))::DECIMAL(29, 4) AS gap
    FROM compared_totals
    GROUP BY ALL
)
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY gap DESC, source_system, practitioner)::INTEGER
           AS place,
       source_system, practitioner, gap
FROM gaps
WHERE gap > 0
QUALIFY place <= 10
