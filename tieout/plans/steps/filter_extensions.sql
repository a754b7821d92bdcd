-- uses: skip_lock_files
SELECT * FROM skip_lock_files WHERE regexp_matches(file_path, '\.(xlsx|xls|csv|tsv)$')
