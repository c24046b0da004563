WITH moments AS (SELECT DISTINCT source_id, class_name, timestamp_sec FROM {{_timed_video_rows}}),
persons AS (FROM moments WHERE class_name = 'person')
SELECT m.*, earlier.timestamp_sec AS last_person_sec, later.timestamp_sec AS next_person_sec,
    m.timestamp_sec - earlier.timestamp_sec AS seconds_alone
FROM moments m
ASOF LEFT JOIN persons earlier
    ON m.source_id = earlier.source_id AND m.timestamp_sec >= earlier.timestamp_sec
ASOF LEFT JOIN persons later
    ON m.source_id = later.source_id AND m.timestamp_sec < later.timestamp_sec
WHERE m.class_name <> 'person'
