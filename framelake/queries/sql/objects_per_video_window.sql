SELECT source_id, floor(timestamp_sec / 10)::BIGINT * 10 AS window_start_sec,
    count(*) AS object_count
FROM detections
WHERE source_type = 'video'
GROUP BY ALL
