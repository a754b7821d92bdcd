-- uses: typed_lines, cell_dates
SELECT practitioner, period AS posted_period, strftime(date, '%Y-%m') AS accounting_period,
       count(*) AS lines,
       coalesce(sum(charges), 0)::DECIMAL(28, 4) AS charges,
       coalesce(sum(payments), 0)::DECIMAL(28, 4) AS payments,
       coalesce(sum(adjustments), 0)::DECIMAL(28, 4) AS adjustments
FROM typed_lines JOIN cell_dates ON text = replace(month_text, '_', '-')
WHERE source_system = 'a' AND period <> accounting_period
GROUP BY ALL
