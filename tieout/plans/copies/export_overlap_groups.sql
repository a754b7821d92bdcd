-- uses: overlapping_exports
WITH RECURSIVE links (one, other) AS (
    SELECT file_id, other_file_id FROM overlapping_exports
    UNION ALL
    SELECT other_file_id, file_id FROM overlapping_exports
), reach (file_id, reached) AS (
    SELECT file_id, file_id FROM export_a
    UNION
    SELECT file_id, other FROM reach JOIN links ON reached = one
)
SELECT file_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY file_id
