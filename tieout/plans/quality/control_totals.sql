-- uses: measure_cells
SELECT source_system, measure,
       count(*) AS lines,
       count(*) FILTER (period IS NULL) AS dropped_lines,
       count(*) FILTER (is_blank) AS blank_cells,
       count(*) FILTER (NOT is_blank AND amount IS NULL) AS failed_cells,
       coalesce(sum(amount), 0)::DECIMAL(28, 4) AS input_amount,
       coalesce(sum(amount) FILTER (period IS NOT NULL), 0)::DECIMAL(28, 4) AS kept_amount,
       coalesce(sum(amount) FILTER (period IS NULL), 0)::DECIMAL(28, 4) AS dropped_amount
FROM measure_cells
GROUP BY ALL
