-- uses: typed_lines, monthly_totals
SELECT *
FROM monthly_totals
JOIN (
    SELECT source_system, practitioner, period,
           min(year(received_at))::INTEGER AS first_batch,
           max(year(received_at))::INTEGER AS last_batch
    FROM typed_lines
    GROUP BY ALL
) USING (source_system, practitioner, period)
