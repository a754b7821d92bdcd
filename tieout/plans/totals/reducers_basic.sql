-- uses: typed_lines
SELECT practitioner, period,
       count(*) AS charges_size,
       count(charges) AS charges_count,
       count(DISTINCT charges) AS charges_nunique,
       coalesce(sum(charges), 0)::DECIMAL(28, 4) AS charges_sum,
       min(charges) AS charges_min,
       max(charges) AS charges_max,
       avg(charges) AS charges_mean,
       first(charges ORDER BY file_id, row_no) FILTER (charges IS NOT NULL) AS charges_first,
       last(charges ORDER BY file_id, row_no) FILTER (charges IS NOT NULL) AS charges_last,
       coalesce(bool_or(charges <> 0), false) AS charges_any,
       coalesce(bool_and(charges <> 0), true) AS charges_all
FROM typed_lines
WHERE source_system = 'a' AND period IS NOT NULL
GROUP BY ALL
