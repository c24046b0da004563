SELECT file_path, first_value(file_path) OVER copies AS original_path,
    first_value(is_loaded) OVER copies AS original_loaded
FROM {{_staging_csv_files}}
WHERE file_text <> ''
WINDOW copies AS (PARTITION BY file_text ORDER BY is_loaded DESC, file_path)
QUALIFY NOT is_loaded AND file_path <> original_path
