-- uses: source_file_manifest
SELECT file_path, modified_at, source_system, practitioner
FROM export_files JOIN source_file_manifest USING (file_path)
WHERE verdict NOT IN ('wrong_depth', 'unknown_system')
