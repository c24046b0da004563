SELECT report, class_name, source_id, dominant_color_name, window_start_sec,
    coalesce(object_count, detection_count, peak_count) AS total, avg_area_pixels, avg_area_ratio
FROM (
    SELECT 'objects_per_class' AS report, * FROM {{objects_per_class}}
    UNION ALL BY NAME
    SELECT 'person_detections_per_source' AS report, * FROM {{person_detections_per_source}}
    UNION ALL BY NAME
    SELECT 'peak_persons_per_source' AS report, * FROM {{peak_persons_per_source}}
    UNION ALL BY NAME
    SELECT 'mean_box_area_by_class' AS report, * FROM {{mean_box_area_by_class}}
    UNION ALL BY NAME
    SELECT 'color_distribution_by_class' AS report, * FROM {{color_distribution_by_class}}
    UNION ALL BY NAME
    SELECT 'objects_per_video_window' AS report, * FROM {{objects_per_video_window}}
)
