-- uses: failed_amounts
WITH cut AS (
    SELECT *,
           regexp_extract(cell_text, '(\d{1,3}(,\d{3})+|\d+)(\.\d+)?') AS number,
           regexp_replace(regexp_replace(cell_text, number, '9', 'l'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS notation
    FROM failed_amounts
    WHERE period IS NOT NULL
), signed AS (
    SELECT *, TRY_CAST(replace(number, ',', '') AS DECIMAL(18, 4)) * CASE
        WHEN notation IN ('9', '$9') THEN 1
        WHEN notation IN ('-9', '-$9', '$-9', '(9)', '($9)', '9-', '$9-', '9 CR', '$9 CR', '9CR', '$9CR')
            THEN -1
    END AS amount
    FROM cut
)
SELECT source_system, practitioner, period, measure, count(*) AS failed_cells,
       count(amount) AS recovered_cells, coalesce(sum(amount), 0)::DECIMAL(28, 4) AS recovered_amount
FROM signed
GROUP BY ALL
