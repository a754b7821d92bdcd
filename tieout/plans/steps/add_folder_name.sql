SELECT file_path, string_split(file_path, '/')[-2] AS folder_name FROM export_files
