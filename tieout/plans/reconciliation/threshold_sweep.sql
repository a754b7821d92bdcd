-- uses: compared_totals
WITH judged AS (
    SELECT *,
           100 * abs(diff_charges) <= threshold * abs(charges) AS charges_close,
           100 * abs(diff_payments) <= threshold * abs(payments) AS payments_close,
           100 * abs(diff_adjustments) <= threshold * abs(adjustments) AS adjustments_close
    FROM (SELECT *, unnest([0, 1, 5, 10, 25, 50, 100]) AS threshold FROM compared_totals)
)
SELECT source_system, threshold, count(*) AS report_rows,
       count(*) FILTER (((charges_close OR charges < 0) AND (payments_close OR payments < 0)
                         AND (adjustments_close OR adjustments < 0)) IS NOT FALSE) AS matches,
       count(*) FILTER (charges_close AND payments_close AND adjustments_close) AS strict_matches
FROM judged
GROUP BY ALL
