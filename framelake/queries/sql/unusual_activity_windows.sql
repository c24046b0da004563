SELECT *, median(abs(object_count - median_count)) OVER (PARTITION BY source_id) AS median_deviation
FROM (
    SELECT * EXCLUDE (person_count),
        median(object_count) OVER (PARTITION BY source_id) AS median_count
    FROM {{_distinct_window_counts}}
    QUALIFY count(*) OVER (PARTITION BY source_id) >= 5
)
QUALIFY median_deviation > 0 AND object_count > median_count + 3 * median_deviation
