-- uses: practitioner_totals, convert_ledger_keys, folded_names
WITH sources AS (
    SELECT practitioner || '_' || period AS concat_key, period, spelling
    FROM practitioner_totals JOIN folded_names ON name = practitioner
), offers AS (
    SELECT matchkey, convert_ledger_keys.period, folded_names.spelling
    FROM convert_ledger_keys
    JOIN folded_names ON name = practitioner
    ANTI JOIN sources ON concat_key = matchkey
), measured AS (
    SELECT concat_key, offers.matchkey, levenshtein(sources.spelling, offers.spelling) AS edits
    FROM sources
    ANTI JOIN ledger_entries ON ledger_entries.matchkey = concat_key
    JOIN offers USING (period)
)
SELECT concat_key, first(matchkey ORDER BY edits, matchkey) AS matchkey,
       min(edits)::INTEGER AS distance, count(*) AS candidates
FROM measured
WHERE edits <= 2
GROUP BY concat_key
