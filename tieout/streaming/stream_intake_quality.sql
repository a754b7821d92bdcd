-- uses: typed_lines
SELECT source_system, received_at::DATE AS received_day,
       count(*) AS lines,
       count(*) - count(line_date) AS undated_lines,
       count(*) FILTER ((charges_text IS NOT NULL AND charges IS NULL)
                        OR (payments_text IS NOT NULL AND payments IS NULL)
                        OR (adjustments_text IS NOT NULL AND adjustments IS NULL)) AS failed_lines,
       count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(charges) FILTER (is_late), 0)::DECIMAL(28, 4) AS late_charges
FROM (SELECT *, received_at >= (period || '-16')::DATE + INTERVAL 1 MONTH AS is_late FROM typed_lines)
GROUP BY ALL
