SELECT source_id, window_start_sec, count(DISTINCT detection_id) AS object_count,
    count(DISTINCT detection_id) FILTER (class_name = 'person') AS person_count
FROM {{_timed_video_rows}}
WHERE detection_id IS NOT NULL
GROUP BY ALL
