-- uses: compared_totals
SELECT source_system, concat_key, charges, payments, adjustments, ledger_charges, ledger_payments,
       ledger_adjustments, match_status, coalesce(comment_text, '') AS comment, note_id
FROM compared_totals
LEFT JOIN (
    FROM review_notes
    WHERE regexp_matches(comment_text, '[^\s\v\x85\pZ]')
    QUALIFY row_number() OVER (PARTITION BY concat_key ORDER BY noted_at DESC, note_id DESC) = 1
) USING (concat_key)
