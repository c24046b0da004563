WITH target AS (SELECT * EXCLUDE (loaded_at, copies) FROM {{dedupe_warehouse}}),
changes AS (
    SELECT * EXCLUDE (file_path, record_number, window_10s)
    FROM {{_loadable_rows}}
    QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY file_path DESC) = 1
)
SELECT *, 'kept' AS outcome FROM target ANTI JOIN changes USING (detection_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN target USING (detection_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN target USING (detection_id)
