-- The text cells of the enclosing query's `cells`, with numbers typed.
WITH numerals AS (
    SELECT c AS cell, regexp_extract(
        COLUMNS(* EXCLUDE (record_number)), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
    )
    FROM cells c
),
typed AS (
    SELECT
        cell.file_path, cell.record_number, cell.source_type, cell.source_id, cell.class_name,
        cell.position_region, cell.dominant_color_name, cell.ingestion_date, cell.detection_id,
        try(trunc(class_id::DECIMAL(38, 18))::BIGINT) AS class_id,
        try(trunc(COLUMNS([
            'frame_number', 'x_min', 'y_min', 'x_max', 'y_max', 'width', 'height', 'area_pixels',
            'frame_width', 'frame_height', 'dom_r', 'dom_g', 'dom_b'
        ])::DOUBLE)::INT),
        nullif(nullif(try_cast(COLUMNS([
            'confidence', 'bbox_area_ratio', 'center_x', 'center_y', 'center_x_norm',
            'center_y_norm', 'timestamp_sec'
        ]) AS DOUBLE), 'inf'), '-inf')
    FROM numerals
)
SELECT
    file_path, record_number, source_type, source_id, frame_number, class_id, class_name,
    confidence, x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
    bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region,
    dominant_color_name, dom_r, dom_g, dom_b, timestamp_sec, ingestion_date, detection_id
FROM typed
