-- Every loaded line with its date, month and amounts.
-- uses: line_cells, cell_dates
SELECT line_cells.*,
       date AS line_date,
       strftime(date, '%Y-%m') AS period,
       TRY_CAST(regexp_extract(COLUMNS('(charges|payments|adjustments)_text'),
                               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 4)) AS '\1'
FROM line_cells
LEFT JOIN cell_dates
    ON text = if(source_system IN ('a', 'e'), date_text, replace(date_text, '_', '-'))
