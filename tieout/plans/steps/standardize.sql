-- uses: typed_lines
SELECT source_system, practitioner, period,
       coalesce(sum(charges), 0)::DECIMAL(28, 4) AS charges,
       coalesce(sum(payments), 0)::DECIMAL(28, 4) AS payments,
       coalesce(sum(adjustments), 0)::DECIMAL(28, 4) AS adjustments,
       string_agg(db_practice_name, '' ORDER BY file_id, row_no) FILTER (source_system <> 'a')
           AS db_practice_name
FROM typed_lines
WHERE source_system <> 'e' AND period IS NOT NULL
GROUP BY ALL
