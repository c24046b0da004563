-- The rows of the enclosing query's `cornered`, with the columns that follow from their corners.
SELECT
    *,
    greatest(x_max - x_min, 1) AS width,
    greatest(y_max - y_min, 1) AS height,
    width * height AS area_pixels,
    area_pixels / greatest(frame_width::BIGINT * frame_height, 1) AS bbox_area_ratio,
    x_min + width / 2 AS center_x,
    y_min + height / 2 AS center_y,
    center_x / nullif(frame_width, 0) AS center_x_norm,
    center_y / nullif(frame_height, 0) AS center_y_norm,
    ['top', 'middle', 'bottom'][3 - (center_y_norm < 1 / 3)::INT - (center_y_norm < 2 / 3)::INT]
        || '-' ||
    ['left', 'center', 'right'][3 - (center_x_norm < 1 / 3)::INT - (center_x_norm < 2 / 3)::INT]
        AS position_region
FROM cornered
