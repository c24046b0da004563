SELECT * EXCLUDE (record_number, window_10s)
FROM {{_loadable_rows}} ANTI JOIN detections USING (detection_id)
QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY file_path) = 1
