-- uses: scan_source_tree
SELECT * FROM scan_source_tree WHERE NOT starts_with(split_part(file_path, '/', 3), '~$')
