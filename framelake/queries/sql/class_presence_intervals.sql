WITH moments AS (
    SELECT source_id, class_name, timestamp_sec, count(*) AS sightings,
        floor(timestamp_sec) - floor(lag(timestamp_sec) OVER in_time) > 3 AS after_gap
    FROM {{_timed_video_rows}}
    WHERE class_name IS NOT NULL
    GROUP BY source_id, class_name, timestamp_sec
    WINDOW in_time AS (PARTITION BY source_id, class_name ORDER BY timestamp_sec)
)
SELECT source_id, class_name, min(timestamp_sec) AS start_sec, max(timestamp_sec) AS end_sec,
    end_sec - start_sec AS duration_sec, sum(sightings)::BIGINT AS detection_count
FROM (
    SELECT *, count(*) FILTER (after_gap)
        OVER (PARTITION BY source_id, class_name ORDER BY timestamp_sec) AS gaps
    FROM moments
)
GROUP BY source_id, class_name, gaps
