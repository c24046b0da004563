SELECT source_id, frame_number, min(timestamp_sec) AS timestamp_sec,
    count(DISTINCT detection_id) AS match_count,
    least(max(confidence) FILTER (class_name = 'person'),
        max(confidence) FILTER (class_name = 'car'))
        AS score
FROM detections
WHERE source_id IS NOT NULL AND frame_number IS NOT NULL AND detection_id IS NOT NULL
    AND confidence >= 0.5 AND class_name IN ('person', 'car', 'van')
GROUP BY source_id, frame_number
HAVING list_sort(list(DISTINCT class_name)) = ['car', 'person']
