-- uses: typed_lines
WITH laid_out AS (
    SELECT file_id, row_no, practitioner, period, charges,
           sum(abs(charges)) OVER (ORDER BY file_id, row_no)::DECIMAL(28, 4) AS running_amount
    FROM typed_lines
    WHERE source_system = 'a' AND period IS NOT NULL AND charges <> 0
), points AS (
    SELECT unnest(generate_series(12500, floor(max(running_amount))::BIGINT, 25000)) AS point
    FROM laid_out
)
SELECT laid_out.*, count(*) AS hits
FROM points ASOF JOIN laid_out ON point <= running_amount
GROUP BY ALL
