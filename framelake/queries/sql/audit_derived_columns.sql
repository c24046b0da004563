WITH cornered AS (
    SELECT x_min, y_min, x_max, y_max, frame_width, frame_height, d AS stored
    FROM detections d
    WHERE x_min + 0.0 + y_min + x_max + y_max IS NOT NULL AND frame_width > 0 AND frame_height > 0
),
verdicts AS (
    SELECT [
        abs(stored.width - width) > 1e-6,
        abs(stored.height - height) > 1e-6,
        abs(stored.area_pixels - area_pixels) > 1e-6,
        abs(stored.bbox_area_ratio - bbox_area_ratio) > 1e-6,
        abs(stored.center_x - center_x) > 1e-6,
        abs(stored.center_y - center_y) > 1e-6,
        abs(stored.center_x_norm - center_x_norm) > 1e-6,
        abs(stored.center_y_norm - center_y_norm) > 1e-6,
        stored.position_region <> position_region
    ] AS wrong
    FROM {{_geometry}}
)
SELECT column_name, count(wrong) AS checked_rows, count(wrong) - count(wrong[place]) AS null_rows,
    count(*) FILTER (wrong[place]) AS wrong_rows
FROM unnest(['width', 'height', 'area_pixels', 'bbox_area_ratio', 'center_x', 'center_y',
    'center_x_norm', 'center_y_norm', 'position_region']) WITH ORDINALITY
        AS audited(column_name, place)
LEFT JOIN (SELECT wrong, generate_subscripts(wrong, 1) AS place FROM verdicts) USING (place)
GROUP BY column_name
