SELECT source_id, count(*) AS detection_count
FROM detections WHERE class_name = 'person' GROUP BY ALL
