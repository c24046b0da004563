SELECT file_path, detection_id, source_type, source_id, class_name, confidence, window_10s,
    count(*) OVER (PARTITION BY file_path, if(source_type = 'video', source_id, NULL), window_10s)
        AS batch_rows
FROM {{_loadable_rows}}
