WITH first_lines AS (
    SELECT file_path, regexp_extract(ltrim(file_text, chr(65279)), '[^\r\n]+') AS line
    FROM {{_staging_csv_files}}
),
headers AS (
    SELECT file_path, {{_record_columns}} AS required, [
        regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) IF line <> ''
    ] AS header
    FROM first_lines
)
SELECT file_path, list_has_all(header, required) AS accepted,
    coalesce(array_to_string([c FOR c IN required IF NOT list_contains(header, c)], ','), '')
        AS missing_columns,
    len([c FOR c IN header IF NOT list_contains(required, c)])::INT AS extra_count
FROM headers
