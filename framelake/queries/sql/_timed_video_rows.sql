SELECT *, floor(timestamp_sec / 10)::BIGINT * 10 AS window_start_sec
FROM detections
WHERE source_type = 'video' AND source_id IS NOT NULL AND timestamp_sec IS NOT NULL
