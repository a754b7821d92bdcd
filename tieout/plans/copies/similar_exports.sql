-- All pairs of system a's files with a similarity of 0.8 or more, without any hashing.
-- uses: signature_holdings
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (
        SELECT DISTINCT file_id,
               (line_date, account_id, procedure_code, charges, payments, adjustments) AS content
        FROM signature_holdings
    )
    QUALIFY size >= 5
), pairs AS (
    SELECT one.file_id, other.file_id AS other_file_id,
           count(*) / (one.size + other.size - count(*)) AS similarity
    FROM contents AS one JOIN contents AS other USING (content)
    WHERE one.file_id < other.file_id
    GROUP BY one.file_id, other.file_id, one.size, other.size
), owners AS (
    SELECT file_id, min(practitioner) AS practitioner FROM export_a GROUP BY file_id
)
SELECT pairs.*, one.practitioner = other.practitioner AS same_practitioner
FROM pairs
JOIN owners AS one ON one.file_id = pairs.file_id
JOIN owners AS other ON other.file_id = pairs.other_file_id
WHERE similarity >= 0.8
