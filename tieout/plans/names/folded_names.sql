-- The names in folders and ledger keys, folded. DuckDB measures edit distance in bytes, so in
-- `spelling` each distinct code point is replaced by a one-byte stand-in.
-- uses: line_cells, convert_ledger_keys
WITH names AS (
    SELECT practitioner AS name, bool_or(is_folder) AS is_folder,
           trim(regexp_replace(lower(nfc_normalize(practitioner)), '[\s\v\x85\pZ]+', ' ', 'g'))
               AS folded
    FROM (
        SELECT practitioner, true AS is_folder FROM line_cells
        UNION
        SELECT practitioner, false FROM convert_ledger_keys WHERE practitioner IS NOT NULL
    )
    GROUP BY practitioner
), with_alphabet AS (
    SELECT *, (SELECT list(DISTINCT letter)
               FROM (SELECT unnest(string_split(folded, '')) AS letter FROM names)) AS alphabet
    FROM names
)
SELECT name, is_folder,
       CASE WHEN len(alphabet) > 127 THEN error('more distinct code points than one-byte stand-ins')
            WHEN folded = '' THEN ''
            ELSE array_to_string(
                [chr(list_position(alphabet, letter)) FOR letter IN string_split(folded, '')], '')
       END AS spelling
FROM with_alphabet
