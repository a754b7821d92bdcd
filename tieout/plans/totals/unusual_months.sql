-- uses: monthly_totals
WITH levels AS (
    SELECT *, median(charges::DECIMAL(30, 6)) OVER history AS level
    FROM monthly_totals
    WINDOW history AS (PARTITION BY source_system, practitioner)
    QUALIFY count(*) OVER history >= 6
), spreads AS (
    SELECT *, median(abs(charges - level)) OVER (PARTITION BY source_system, practitioner) AS spread
    FROM levels
)
SELECT source_system, practitioner, period, charges, level::DOUBLE AS median_charges,
       spread::DOUBLE AS mad, 0.6745 * (charges - level)::DOUBLE / mad AS score
FROM spreads
WHERE spread > 0 AND abs(score) > 3.5
