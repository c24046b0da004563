SELECT class_id, d.class_name, coalesce(l.class_name, 'class_' || class_id) AS expected_name,
    l.class_name IS NOT NULL AS listed,
    if(d.class_name = expected_name, 'ok', 'mismatch') AS status,
    row_count
FROM (SELECT class_id, class_name, count(*) AS row_count FROM detections GROUP BY ALL) d
LEFT JOIN class_labels l USING (class_id)
WHERE class_id IS NOT NULL
UNION ALL
SELECT class_id, NULL, class_name, true, 'unused', 0
FROM class_labels ANTI JOIN detections USING (class_id)
