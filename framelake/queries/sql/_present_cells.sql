-- The rows of the enclosing query's `staged`, with missing cells as nulls.
SELECT
    file_path,
    record_number,
    CASE WHEN COLUMNS(* EXCLUDE (file_path, record_number)) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(* EXCLUDE (file_path, record_number)) END
FROM staged
