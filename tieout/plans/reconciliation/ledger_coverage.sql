-- uses: monthly_totals
WITH sources AS (
    SELECT practitioner || '_' || period AS concat_key, count(*) AS totals, sum(charges) AS amount
    FROM monthly_totals
    GROUP BY ALL
), books AS (
    SELECT matchkey AS concat_key, count(*) AS booked, coalesce(sum(ledger_charges), 0) AS amount
    FROM ledger_entries
    WHERE matchkey IS NOT NULL
    GROUP BY ALL
)
SELECT concat_key, coalesce(totals, 0) AS systems, coalesce(booked, 0) AS entries,
       CASE WHEN totals IS NULL THEN 'ledger_only' WHEN booked IS NULL THEN 'source_only'
            ELSE 'both' END AS coverage,
       sources.amount::DECIMAL(28, 4) AS charges,
       books.amount::DECIMAL(28, 4) AS ledger_charges
FROM sources FULL JOIN books USING (concat_key)
