WITH boxes AS (
    SELECT class_name,
        [c FOR c IN range(16) IF 16.0 * x_min < (c + 1) * frame_width
            AND 16.0 * x_max > c * frame_width]
            AS across,
        [c FOR c IN range(16) IF 16.0 * y_min < (c + 1) * frame_height
            AND 16.0 * y_max > c * frame_height]
            AS down
    FROM {{_classified_rows}}
    WHERE frame_width > 0 AND frame_height > 0 AND x_max > x_min AND y_max > y_min
)
SELECT class_name, x::INT AS grid_x, y::INT AS grid_y, count(*) AS box_count
FROM (SELECT *, unnest(down) AS y FROM (SELECT class_name, down, unnest(across) AS x FROM boxes))
GROUP BY ALL
