-- uses: folded_names
WITH RECURSIVE links AS MATERIALIZED (
    SELECT one.name AS one, other.name AS other, other.is_folder AS other_is_folder
    FROM folded_names AS one
    JOIN folded_names AS other ON abs(length(one.spelling) - length(other.spelling)) <= 1
    WHERE levenshtein(one.spelling, other.spelling) <= 1
), reach (name, is_folder, reached, reached_is_folder) AS (
    SELECT name, is_folder, name, is_folder FROM folded_names
    UNION
    SELECT name, is_folder, other, other_is_folder FROM reach JOIN links ON reached = one
)
SELECT name, is_folder, first(reached ORDER BY reached_is_folder DESC, reached) AS cluster_name,
       count(*) AS cluster_size
FROM reach
GROUP BY ALL
