WITH shown AS (SELECT *, count(*) OVER (PARTITION BY class_name) AS frames FROM {{_frame_classes}})
SELECT a.class_name AS class_a, b.class_name AS class_b, a.frames AS frames_a, b.frames AS frames_b,
    count(*) AS frames_both,
    count(*) / a.frames / b.frames * (SELECT count(DISTINCT (source_id, frame_number)) FROM shown)
        AS lift
FROM shown a JOIN shown b USING (source_id, frame_number)
WHERE a.class_name < b.class_name
GROUP BY a.class_name, b.class_name, a.frames, b.frames
