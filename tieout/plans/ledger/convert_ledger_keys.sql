WITH cut AS (
    SELECT matchkey, count(*) AS entries,
           regexp_extract(regexp_replace(matchkey, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                          '(?s)^(.+)_(\d{4}-\d\d|[A-Za-z]+_\d{4})$', ['name', 'month']) AS part
    FROM ledger_entries
    WHERE matchkey IS NOT NULL
    GROUP BY matchkey
), dated AS (
    SELECT *, strftime(try_strptime(part.month, ['%Y-%m', '%B_%Y']), '%Y-%m') AS period FROM cut
)
SELECT matchkey,
       CASE WHEN period IS NULL THEN 'invalid' WHEN period = part.month THEN 'iso' ELSE 'named' END
           AS style,
       if(period IS NULL, NULL, part.name) AS practitioner,
       period,
       practitioner || '_' || period AS new_key,
       entries
FROM dated
