SELECT
    file_path,
    count(*) AS rows_read,
    count(*) FILTER (reason = 'missing_key') AS missing_key,
    count(*) FILTER (reason = 'unreadable') AS unreadable,
    count(*) FILTER (reason = 'confidence_range') AS confidence_range,
    count(*) FILTER (reason = 'invalid_box') AS invalid_box,
    count(*) FILTER (reason = 'duplicate') AS duplicate,
    count(*) FILTER (reason IS NULL AND source_type NOT IN ('image', 'video')) AS unrouted,
    count(*) FILTER (reason IS NULL AND source_type = 'image') AS image_rows,
    count(*) FILTER (reason IS NULL AND source_type = 'video') AS video_rows,
    (image_rows + video_rows) / rows_read AS loadable_share
FROM {{_checked_backlog}}
GROUP BY file_path
