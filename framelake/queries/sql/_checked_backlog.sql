WITH staged AS (FROM staged_rows)
FROM {{_checked_rows}}
