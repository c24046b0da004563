SELECT DISTINCT trim(loaded_path, ' ' || chr(9) || chr(10) || chr(13)) AS file_path
FROM load_checkpoint
WHERE file_path <> ''
