WITH RECURSIVE links AS (
    FROM folder_renames
    WHERE old_name <> new_name
    QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY renamed_at DESC, rename_id DESC) = 1
), paths (old_name, current_name, hops, last_renamed_at) AS (
    SELECT old_name, new_name, 1, renamed_at FROM links
    UNION ALL
    SELECT paths.old_name, new_name, hops + 1, renamed_at
    FROM paths JOIN links ON links.old_name = current_name AND renamed_at > last_renamed_at
)
SELECT * FROM paths QUALIFY hops = max(hops) OVER (PARTITION BY old_name)
