WITH stored AS (
    FROM detections
    WHERE source_id IS NOT NULL AND detection_id IS NOT NULL AND class_name <> 'class_name'
),
ids AS (
    SELECT source_id, count(s.class_name) > 0 AS is_staged, count(d.class_name) > 0 AS is_stored,
        bool_or(s.class_name = d.class_name AND s.x_min = d.x_min AND s.y_min = d.y_min
            AND s.x_max = d.x_max AND s.y_max = d.y_max) IS TRUE AS agrees
    FROM {{_loadable_rows}} s FULL JOIN stored d USING (source_id, detection_id)
    GROUP BY source_id, detection_id
)
SELECT source_id, count(*) FILTER (NOT is_stored) AS only_staged,
    count(*) FILTER (NOT is_staged) AS only_stored, count(*) FILTER (agrees) AS matching,
    count(*) FILTER (is_staged AND is_stored AND NOT agrees) AS differing
FROM ids
GROUP BY source_id
