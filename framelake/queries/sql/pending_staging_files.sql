SELECT file_path, row_number() OVER (ORDER BY file_path) AS load_order,
    strlen(file_text) AS size_bytes
FROM {{_staging_csv_files}}
WHERE NOT is_loaded
