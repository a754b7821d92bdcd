SELECT file_path,
       if(len(segments) = 3, segments[1], NULL) AS source_system,
       if(len(segments) = 3, segments[2], NULL) AS practitioner,
       segments[-1] AS file_name,
       octet_length(file_bytes) AS size_bytes,
       CASE WHEN len(segments) <> 3 THEN 'wrong_depth'
            WHEN segments[1] NOT IN ('a', 'b', 'c', 'd', 'e') THEN 'unknown_system'
            WHEN starts_with(segments[3], '~$') THEN 'lock_file'
            WHEN NOT regexp_matches(segments[3], '\.(xlsx|xls|csv|tsv)$') THEN 'other_suffix'
            ELSE 'export' END AS verdict
FROM (SELECT *, string_split(file_path, '/') AS segments FROM export_files)
