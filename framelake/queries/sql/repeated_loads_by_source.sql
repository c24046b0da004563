SELECT source_id, count(*) AS row_count, count(DISTINCT detection_id) AS distinct_ids,
    row_count - distinct_ids AS surplus_rows, count(DISTINCT ingestion_date) AS run_count,
    count(DISTINCT loaded_at) AS load_count,
    count(DISTINCT detection_id) FILTER (variant > 1) AS conflicting_ids
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY source_id, detection_id
        ORDER BY class_name, confidence, x_min, y_min, x_max, y_max
    ) AS variant
    FROM {{_classified_rows}}
    WHERE source_id IS NOT NULL AND detection_id IS NOT NULL
)
GROUP BY source_id
HAVING surplus_rows > 0
