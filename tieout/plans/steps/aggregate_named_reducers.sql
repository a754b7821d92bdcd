-- uses: typed_lines
SELECT practitioner, period,
       avg(charges) AS charges,
       median(payments::DOUBLE) AS payments,
       max(adjustments) AS adjustments,
       last(db_practice_name ORDER BY file_id, row_no) FILTER (db_practice_name IS NOT NULL)
           AS db_practice_name
FROM typed_lines
WHERE source_system = 'e' AND period IS NOT NULL
GROUP BY ALL
