WITH crowded AS (
    SELECT source_id, frame_number, count(DISTINCT detection_id) AS persons,
        frame_number - row_number() OVER (PARTITION BY source_id ORDER BY frame_number) AS episode
    FROM detections
    WHERE source_type = 'video' AND class_name = 'person'
        AND source_id IS NOT NULL AND frame_number IS NOT NULL
    GROUP BY source_id, frame_number
    HAVING persons >= 3
)
SELECT source_id, min(frame_number) AS first_frame, max(frame_number) AS last_frame,
    count(*) AS frame_count, max(persons) AS peak_persons, avg(persons) AS avg_persons
FROM crowded
GROUP BY source_id, episode
