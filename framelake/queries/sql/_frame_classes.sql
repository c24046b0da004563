SELECT DISTINCT source_id, frame_number, class_name
FROM {{_classified_rows}}
WHERE source_id IS NOT NULL AND frame_number IS NOT NULL
