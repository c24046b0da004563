WITH counts AS (
    SELECT source_id, window_start_sec, count(*) AS objects FROM {{_timed_video_rows}} GROUP BY ALL
),
timeline AS (
    SELECT source_id,
        unnest(generate_series(min(window_start_sec), max(window_start_sec), 10))
            AS window_start_sec
    FROM counts
    GROUP BY source_id
)
SELECT source_id, window_start_sec, coalesce(objects, 0) AS object_count,
    avg(object_count) OVER (video ROWS 5 PRECEDING) AS minute_avg,
    (sum(object_count) OVER video)::BIGINT AS running_total
FROM timeline LEFT JOIN counts USING (source_id, window_start_sec)
WINDOW video AS (PARTITION BY source_id ORDER BY window_start_sec)
