-- uses: source_file_manifest
SELECT file_path,
       first_value(file_path) OVER copies AS original_path,
       size_bytes,
       count(*) OVER (PARTITION BY file_bytes) AS group_size,
       [source_system, practitioner] = first_value([source_system, practitioner]) OVER copies
           AS same_folder
FROM source_file_manifest JOIN export_files USING (file_path)
WHERE verdict = 'export' AND size_bytes > 0
WINDOW copies AS (PARTITION BY file_bytes ORDER BY modified_at, file_path)
QUALIFY row_number() OVER copies > 1
