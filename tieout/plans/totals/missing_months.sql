-- uses: practitioner_totals
SELECT practitioner,
       strftime(present + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
       strftime(resumed - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
       (date_diff('month', present, resumed) - 1)::INTEGER AS months
FROM (
    SELECT practitioner, (period || '-01')::DATE AS present,
           lead(present) OVER (PARTITION BY practitioner ORDER BY period) AS resumed
    FROM practitioner_totals
)
WHERE months > 0
