-- uses: typed_lines
SELECT date_format, source_system, practitioner, period,
       coalesce(sum(charges), 0)::DECIMAL(28, 4) AS charges,
       coalesce(sum(payments), 0)::DECIMAL(28, 4) AS payments,
       coalesce(sum(adjustments), 0)::DECIMAL(28, 4) AS adjustments,
       count(*) AS lines
FROM (
    SELECT * EXCLUDE (period),
           unnest(['%Y-%m-%d', '%B_%Y', '%Y']) AS date_format,
           unnest([strftime(line_date, '%Y-%m-%d'), strftime(line_date, '%B_%Y'),
                   strftime(line_date, '%Y')]) AS period
    FROM typed_lines
)
WHERE source_system IN ('a', 'b', 'e') AND line_date IS NOT NULL
GROUP BY ALL
