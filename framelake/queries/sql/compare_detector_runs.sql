WITH sides AS (
    SELECT *, min(run_id) OVER frame AS old_run, max(run_id) OVER frame AS new_run
    FROM {{_pixel_boxes}}
    WINDOW frame AS (PARTITION BY source_id, frame_number)
    QUALIFY old_run < new_run AND run_id IN (old_run, new_run)
),
compared AS (
    SELECT *, EXISTS (
        FROM sides b
        WHERE b.source_id = a.source_id AND b.frame_number = a.frame_number
            AND b.class_id = a.class_id AND b.run_id <> a.run_id
            AND {{_shared_area}} > 0 AND 2 * {{_shared_area}} >= {{_union_area}}
    ) AS is_matched
    FROM sides a
)
SELECT o.model_name AS old_model, n.model_name AS new_model, class_id,
    count(*) FILTER (c.run_id = old_run) AS old_boxes,
    count(*) FILTER (c.run_id = new_run) AS new_boxes,
    count(*) FILTER (c.run_id = old_run AND is_matched) AS old_matched,
    count(*) FILTER (c.run_id = new_run AND is_matched) AS new_matched
FROM compared c
LEFT JOIN detector_runs o ON o.run_id = old_run
LEFT JOIN detector_runs n ON n.run_id = new_run
GROUP BY ALL
