-- uses: typed_lines
WITH marked AS (
    SELECT *, file_id = first_value(file_id) OVER (
        PARTITION BY source_system, practitioner, period ORDER BY received_at DESC, file_id DESC
    ) AS wins
    FROM typed_lines
    WHERE source_system IN ('c', 'd') AND period IS NOT NULL
)
SELECT source_system, practitioner, period,
       max(file_id) FILTER (wins) AS file_id,
       coalesce(sum(charges) FILTER (wins), 0)::DECIMAL(28, 4) AS charges,
       coalesce(sum(payments) FILTER (wins), 0)::DECIMAL(28, 4) AS payments,
       coalesce(sum(adjustments) FILTER (wins), 0)::DECIMAL(28, 4) AS adjustments,
       count(DISTINCT file_id) FILTER (NOT wins) AS superseded_files,
       coalesce(sum(charges) FILTER (NOT wins), 0)::DECIMAL(28, 4) AS superseded_charges
FROM marked
GROUP BY ALL
