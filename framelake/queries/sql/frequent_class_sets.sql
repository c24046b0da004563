WITH RECURSIVE shown AS {{_frame_classes}},
total AS (SELECT count(DISTINCT (source_id, frame_number)) FROM shown),
occurrences AS (
    SELECT DISTINCT source_id, frame_number, []::VARCHAR[] AS classes FROM shown
    UNION ALL
    SELECT source_id, frame_number, list_append(classes, class_name)
    FROM occurrences JOIN shown USING (source_id, frame_number)
    WHERE classes = [] OR class_name > classes[-1]
    QUALIFY count(*) OVER (PARTITION BY classes, class_name) >= greatest((FROM total) / 500, 5)
)
SELECT classes, len(classes)::INT AS set_size, count(*) AS frame_count,
    count(*) / (FROM total) AS support
FROM occurrences
WHERE classes <> []
GROUP BY classes
