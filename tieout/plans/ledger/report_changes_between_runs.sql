-- uses: monthly_totals, compared_totals, apply_ledger_changes
WITH earlier AS (
    SELECT source_system, practitioner, period,
           if(count(matchkey) = 0, 'Missing', max(match_status)) AS status_before
    FROM compared_totals
    GROUP BY ALL
), later AS (
    SELECT source_system, practitioner, period,
           CASE WHEN count(matchkey) = 0 THEN 'Missing'
                WHEN bool_or((charges >= 0 AND 4 * abs(charges - ledger_charges) > charges)
                    OR (payments >= 0 AND 4 * abs(payments - ledger_payments) > payments)
                    OR (adjustments >= 0 AND 4 * abs(adjustments - ledger_adjustments) > adjustments))
                    THEN 'Mismatch'
                ELSE 'Match' END AS status_after
    FROM monthly_totals LEFT JOIN apply_ledger_changes ON matchkey = practitioner || '_' || period
    GROUP BY ALL
)
SELECT * FROM earlier JOIN later USING (source_system, practitioner, period)
WHERE status_before <> status_after
