-- uses: reconcile_tolerance
WITH rated AS (
    SELECT * EXCLUDE (concat_key, memo, comment) REPLACE (
        if(diff_charges IS NULL, NULL, abs(pct_charges)) AS pct_charges,
        if(diff_payments IS NULL, NULL, abs(pct_payments)) AS pct_payments,
        if(diff_adjustments IS NULL, NULL, abs(pct_adjustments)) AS pct_adjustments
    ) RENAME (match_status AS usual_status)
    FROM reconcile_tolerance
)
SELECT * EXCLUDE (usual_status),
       if(pct_charges <= 25 AND pct_payments <= 25 AND pct_adjustments <= 25, 'Match', 'Mismatch')
           AS match_status,
       CASE WHEN match_status = usual_status THEN NULL
            WHEN matchkey IS NULL THEN 'no_entry'
            WHEN ledger_charges IS NULL OR ledger_payments IS NULL OR ledger_adjustments IS NULL
                THEN 'null_amount'
            ELSE 'negative_total' END AS false_match
FROM rated
