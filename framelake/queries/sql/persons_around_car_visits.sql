SELECT v.source_id, start_sec, end_sec,
    count(DISTINCT detection_id) FILTER (floor(start_sec) - sec BETWEEN 1 AND 5) AS persons_before,
    count(DISTINCT detection_id) FILTER (sec BETWEEN floor(start_sec) AND floor(end_sec))
        AS persons_during,
    count(DISTINCT detection_id) FILTER (sec - floor(end_sec) BETWEEN 1 AND 5) AS persons_after
FROM {{class_presence_intervals}} v
LEFT JOIN (SELECT *, floor(timestamp_sec) AS sec FROM {{_timed_video_rows}}) p
    ON p.source_id = v.source_id AND p.class_name = 'person'
WHERE v.class_name = 'car'
GROUP BY ALL
