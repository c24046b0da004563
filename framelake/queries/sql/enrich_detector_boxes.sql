WITH cornered AS (
    SELECT *, least(x_max, frame_width) > greatest(x_min, 0)
        AND least(y_max, frame_height) > greatest(y_min, 0)
        AND mean_r + mean_g + mean_b IS NOT NULL AS has_color,
        if(has_color, [trunc(mean_r), trunc(mean_g), trunc(mean_b)], [0, 0, 0])::INT[] AS rgb,
        list_sort(rgb) AS levels
    FROM {{_pixel_boxes}}
)
SELECT run_id, source_type, source_id, frame_number, class_id,
    coalesce(class_name, 'class_' || class_id) AS class_name, confidence,
    x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
    bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region,
    CASE
        WHEN NOT has_color THEN 'unknown'
        WHEN levels[3] < 40 THEN 'black'
        WHEN levels[1] > 215 THEN 'white'
        WHEN levels[3] - levels[1] < 25 THEN 'gray'
        WHEN levels[2] < 100 THEN ['red', 'green', 'blue'][list_position(rgb, levels[3])]
        WHEN rgb[1] = levels[3] AND rgb[2] = levels[3] THEN 'yellow'
        ELSE 'other'
    END AS dominant_color_name,
    rgb[1] AS dom_r, rgb[2] AS dom_g, rgb[3] AS dom_b,
    if(source_type = 'image', 0, frame_number / if(fps > 0 AND NOT isnan(fps), fps, 25))
        AS timestamp_sec,
    strftime(started_at, '%Y-%m-%d %H:%M:%S') AS ingestion_date,
    source_id || '_' || frame_number || '_' || box_index AS detection_id
FROM {{_geometry}} LEFT JOIN class_labels USING (class_id) LEFT JOIN detector_runs USING (run_id)
