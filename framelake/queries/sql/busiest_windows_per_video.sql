SELECT source_id,
    row_number() OVER (PARTITION BY source_id ORDER BY object_count DESC, window_start_sec)::INT
        AS window_rank,
    window_start_sec, object_count, person_count
FROM {{_distinct_window_counts}}
QUALIFY window_rank <= 3
