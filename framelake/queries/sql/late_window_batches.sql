SELECT source_id, window_start_sec // 10 AS window_10s, count(DISTINCT loaded_at) AS load_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(*) FILTER (is_late) AS late_rows,
    count(DISTINCT detection_id) - count(DISTINCT detection_id) FILTER (NOT is_late) AS late_new_ids
FROM (
    SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY source_id, window_start_sec) AS is_late
    FROM {{_timed_video_rows}}
)
GROUP BY source_id, window_start_sec
HAVING load_count > 1
