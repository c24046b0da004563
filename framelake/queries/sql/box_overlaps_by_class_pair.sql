WITH boxes AS (
    SELECT DISTINCT source_id, frame_number, class_name, x_min, y_min, x_max, y_max
    FROM detections
    WHERE class_name IS NOT NULL AND x_max > x_min AND y_max > y_min
)
SELECT source_id, a.class_name AS class_a, b.class_name AS class_b, count(*) AS pair_count,
    count(DISTINCT frame_number) AS frame_count, avg({{_shared_area}} / {{_union_area}}) AS avg_iou,
    max({{_shared_area}} / {{_union_area}}) AS max_iou
FROM boxes a JOIN boxes b USING (source_id, frame_number)
WHERE a < b AND {{_shared_area}} > 0
GROUP BY ALL
