WITH stored AS (
    SELECT source_id, floor(timestamp_sec / 10)::BIGINT AS window_10s, count(*) AS old_rows
    FROM {{_timed_video_rows}}
    GROUP BY ALL
),
restaged AS (
    SELECT source_id, window_10s, count(DISTINCT detection_id) AS new_rows
    FROM {{_loadable_rows}}
    WHERE source_type = 'video'
    GROUP BY ALL
)
SELECT source_id, window_10s, coalesce(old_rows, 0) AS rows_before,
    coalesce(new_rows, old_rows) AS rows_after, new_rows IS NOT NULL AS replaced
FROM stored FULL JOIN restaged USING (source_id, window_10s)
