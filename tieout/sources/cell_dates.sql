-- The date of every distinct date text, with and without its underscores read as dashes.
-- uses: line_cells
SELECT text, CASE
    WHEN regexp_matches(text, '(^|[-/ ])0000($|[-/])') THEN NULL
    WHEN regexp_full_match(
        text, '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
    ) THEN try_strptime(regexp_extract(text, '^[\d-]+'), '%Y-%m-%d')
    WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
    WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%m-%d-%Y')
    WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(text, '%Y/%m/%d')
    WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
    WHEN regexp_full_match(text, '\d{4}-\d\d?') THEN try_strptime(text, '%Y-%m')
    WHEN regexp_full_match(text, '\d\d?-\d{4}') THEN try_strptime(text, '%m-%Y')
    WHEN regexp_full_match(text, '[A-Za-z]+[- ]\d{4}')
        THEN try_strptime(replace(text, ' ', '-'), ['%B-%Y', '%b-%Y'])
    WHEN regexp_full_match(text, '\d{4}-[A-Za-z]+') THEN try_strptime(text, ['%Y-%B', '%Y-%b'])
END::DATE AS date
FROM (
    SELECT DISTINCT
        unnest([date_text, replace(date_text, '_', '-'), replace(month_text, '_', '-')]) AS text
    FROM line_cells
)
