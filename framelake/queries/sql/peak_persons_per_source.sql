SELECT DISTINCT ON (source_id) source_id, count(*) AS peak_count
FROM detections
WHERE class_name = 'person'
GROUP BY source_id, frame_number
ORDER BY peak_count DESC
