SELECT file_path, string_split(file_path, '/')[-3] AS parent_folder FROM export_files
