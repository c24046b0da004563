WITH truth AS (
    SELECT stored, coalesce(l.class_name, 'class_' || stored.class_id) AS class_name,
        if(stored.x_max <= stored.x_min, 1, stored.x_max - stored.x_min) AS width,
        if(stored.y_max <= stored.y_min, 1, stored.y_max - stored.y_min) AS height,
        width * height AS area_pixels,
        if(stored.frame_width > 0 AND stored.frame_height > 0, 1, NULL) AS sized,
        area_pixels / (sized * stored.frame_width::BIGINT * stored.frame_height) AS bbox_area_ratio,
        stored.x_min + width / 2 AS center_x,
        stored.y_min + height / 2 AS center_y,
        center_x / (sized * stored.frame_width) AS center_x_norm,
        center_y / (sized * stored.frame_height) AS center_y_norm,
        ['top', 'middle', 'bottom'][3 - (center_y_norm < 1 / 3)::INT - (center_y_norm < 2 / 3)::INT]
            || '-' ||
        ['left', 'center', 'right'][3 - (center_x_norm < 1 / 3)::INT - (center_x_norm < 2 / 3)::INT]
            AS position_region,
        [stored.dom_r, stored.dom_g, stored.dom_b] AS rgb,
        list_sort(rgb) AS levels,
        CASE
            WHEN list_count(rgb) < 3 THEN NULL
            WHEN rgb = [0, 0, 0] AND stored.dominant_color_name = 'unknown' THEN NULL
            WHEN levels[3] < 40 THEN 'black'
            WHEN levels[1] > 215 THEN 'white'
            WHEN levels[3] - levels[1] < 25 THEN 'gray'
            WHEN levels[2] < 100 THEN ['red', 'green', 'blue'][list_position(rgb, levels[3])]
            WHEN rgb[1] = levels[3] AND rgb[2] = levels[3] THEN 'yellow'
            ELSE 'other'
        END AS dominant_color_name
    FROM (SELECT d AS stored FROM detections d)
    LEFT JOIN class_labels l ON l.class_id = stored.class_id
), fixes AS (
    SELECT stored,
        if(stored.class_name = class_name, NULL, class_name) AS class_name,
        if(abs(stored.width - width) <= 1e-6, NULL, width) AS width,
        if(abs(stored.height - height) <= 1e-6, NULL, height) AS height,
        if(abs(stored.area_pixels - area_pixels) <= 1e-6, NULL, area_pixels) AS area_pixels,
        if(abs(stored.bbox_area_ratio - bbox_area_ratio) <= 1e-6, NULL, bbox_area_ratio) AS bbox_area_ratio,
        if(abs(stored.center_x - center_x) <= 1e-6, NULL, center_x) AS center_x,
        if(abs(stored.center_y - center_y) <= 1e-6, NULL, center_y) AS center_y,
        if(abs(stored.center_x_norm - center_x_norm) <= 1e-6, NULL, center_x_norm) AS center_x_norm,
        if(abs(stored.center_y_norm - center_y_norm) <= 1e-6, NULL, center_y_norm) AS center_y_norm,
        if(stored.position_region = position_region, NULL, position_region) AS position_region,
        if(stored.dominant_color_name = dominant_color_name, NULL, dominant_color_name) AS dominant_color_name
    FROM truth
)
SELECT
    stored.* REPLACE (
        coalesce(fixes.class_name, stored.class_name) AS class_name,
        coalesce(fixes.width, stored.width) AS width,
        coalesce(fixes.height, stored.height) AS height,
        coalesce(fixes.area_pixels, stored.area_pixels) AS area_pixels,
        coalesce(fixes.bbox_area_ratio, stored.bbox_area_ratio) AS bbox_area_ratio,
        coalesce(fixes.center_x, stored.center_x) AS center_x,
        coalesce(fixes.center_y, stored.center_y) AS center_y,
        coalesce(fixes.center_x_norm, stored.center_x_norm) AS center_x_norm,
        coalesce(fixes.center_y_norm, stored.center_y_norm) AS center_y_norm,
        coalesce(fixes.position_region, stored.position_region) AS position_region,
        coalesce(fixes.dominant_color_name, stored.dominant_color_name) AS dominant_color_name
    ),
    concat_ws(
        ',',
        if(fixes.class_name IS NULL, NULL, 'class_name'),
        if(fixes.width IS NULL, NULL, 'width'),
        if(fixes.height IS NULL, NULL, 'height'),
        if(fixes.area_pixels IS NULL, NULL, 'area_pixels'),
        if(fixes.bbox_area_ratio IS NULL, NULL, 'bbox_area_ratio'),
        if(fixes.center_x IS NULL, NULL, 'center_x'),
        if(fixes.center_y IS NULL, NULL, 'center_y'),
        if(fixes.center_x_norm IS NULL, NULL, 'center_x_norm'),
        if(fixes.center_y_norm IS NULL, NULL, 'center_y_norm'),
        if(fixes.position_region IS NULL, NULL, 'position_region'),
        if(fixes.dominant_color_name IS NULL, NULL, 'dominant_color_name')
    ) AS repaired
FROM fixes
WHERE repaired <> ''
