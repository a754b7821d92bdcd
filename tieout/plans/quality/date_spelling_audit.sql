-- uses: typed_lines
SELECT source_system, date_cell, line_date AS parsed_date, period AS iso_period,
       strftime(line_date, '%B_%Y') AS named_period,
       count(*) AS lines, count(DISTINCT file_id) AS files
FROM typed_lines
WHERE date_cell IS NOT NULL
GROUP BY ALL
