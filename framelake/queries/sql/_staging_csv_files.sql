SELECT *, file_path IN {{_checkpoint_paths}} AS is_loaded
FROM staging_files
WHERE regexp_full_match(file_path, 'staging/[^/.][^/]*\.csv')
