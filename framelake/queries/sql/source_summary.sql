SELECT source_id, count(*) AS object_count, count(DISTINCT frame_number) AS frame_count,
    count(DISTINCT class_name) AS class_count, min(timestamp_sec) AS first_sec,
    max(timestamp_sec) AS last_sec, avg(confidence) AS avg_confidence,
    first(class_name ORDER BY class_rows DESC, class_name) AS top_class
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_id, class_name) AS class_rows
    FROM {{_classified_rows}}
    WHERE source_id IS NOT NULL
)
GROUP BY source_id
