SELECT class_name,
    row_number() OVER (PARTITION BY class_name ORDER BY confidence DESC, source_id)::INT
        AS shot_rank,
    source_id, frame_number, confidence
FROM (
    SELECT DISTINCT ON (class_name, source_id) *
    FROM {{_classified_rows}}
    WHERE source_id IS NOT NULL AND frame_number IS NOT NULL AND confidence BETWEEN 0 AND 1
    ORDER BY confidence DESC, frame_number
)
QUALIFY shot_rank <= 10
