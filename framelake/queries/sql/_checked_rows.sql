-- The typed rows of the enclosing query's `staged`, each with the reason to drop it, if any.
WITH cells AS {{_present_cells}},
checked AS (
    SELECT t.*, CASE
        WHEN c.source_type IS NULL OR c.source_id IS NULL OR c.class_id IS NULL
            OR c.class_name IS NULL OR c.confidence IS NULL OR c.detection_id IS NULL
            THEN 'missing_key'
        WHEN t.class_id IS NULL OR t.confidence IS NULL OR t.frame_number IS NULL
            OR (t.timestamp_sec IS NULL AND c.timestamp_sec IS NOT NULL)
            OR (c.timestamp_sec IS NULL AND c.source_type = 'video')
            THEN 'unreadable'
        WHEN t.confidence < 0 OR t.confidence > 1 THEN 'confidence_range'
        WHEN (t.x_min >= 0 AND t.y_min >= 0 AND t.x_max > t.x_min AND t.y_max > t.y_min) IS NOT TRUE
            THEN 'invalid_box'
    END AS defect
    FROM {{_typed_cells}} t JOIN cells c USING (file_path, record_number)
)
SELECT * EXCLUDE (defect),
    coalesce(defect, if(record_number > first_valid, 'duplicate', NULL)) AS reason
FROM (
    SELECT *, min(record_number) FILTER (defect IS NULL)
        OVER (PARTITION BY file_path, detection_id) AS first_valid
    FROM checked
)
