WITH cornered AS {{_pixel_boxes}}
SELECT run_id, source_id, frame_number, box_index, x_min, y_min, x_max, y_max, width, height,
    area_pixels, bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region
FROM {{_geometry}}
