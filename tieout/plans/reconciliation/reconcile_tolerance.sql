-- uses: compared_totals
WITH rated AS (
    SELECT * EXCLUDE (match_status), [
        CASE WHEN coalesce(pair[1], 0) = 0 THEN 0
             WHEN pair[2] = 0 THEN 'Infinity'::DOUBLE
             ELSE round_even(100 * abs(pair[1]) / pair[2], 10) END
        FOR pair IN
        [[diff_charges, charges], [diff_payments, payments], [diff_adjustments, adjustments]]
    ] AS percentages
    FROM compared_totals
)
SELECT * EXCLUDE (percentages),
       percentages[1] AS pct_charges,
       percentages[2] AS pct_payments,
       percentages[3] AS pct_adjustments,
       if(list_max(percentages) <= 25, 'Match', 'Mismatch') AS match_status,
       '' AS comment
FROM rated
